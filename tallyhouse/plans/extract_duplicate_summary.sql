-- Repeated and conflicting rows per raw extract table.
SELECT 'wb_order' AS table_name, (SELECT count(*) FROM wb_order) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM wb_order)) AS distinct_rows,
       (SELECT count(*) FROM wb_order) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wb_order)) AS repeat_rows,
       (SELECT count(DISTINCT id) FROM wb_order) AS ids, (SELECT count(*) FROM (SELECT DISTINCT id, extracted_at FROM wb_order)) AS versions,
       (SELECT count(*) FROM (SELECT id, extracted_at FROM (SELECT DISTINCT * FROM wb_order) GROUP BY 1, 2 HAVING count(*) > 1)) AS conflicting_versions
UNION ALL
SELECT 'wb_order_position' AS table_name, (SELECT count(*) FROM wb_order_position) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM wb_order_position)) AS distinct_rows,
       (SELECT count(*) FROM wb_order_position) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wb_order_position)) AS repeat_rows,
       (SELECT count(DISTINCT id) FROM wb_order_position) AS ids, (SELECT count(*) FROM (SELECT DISTINCT id, extracted_at FROM wb_order_position)) AS versions,
       (SELECT count(*) FROM (SELECT id, extracted_at FROM (SELECT DISTINCT * FROM wb_order_position) GROUP BY 1, 2 HAVING count(*) > 1)) AS conflicting_versions
UNION ALL
SELECT 'ozon_order' AS table_name, (SELECT count(*) FROM ozon_order) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ozon_order)) AS distinct_rows,
       (SELECT count(*) FROM ozon_order) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ozon_order)) AS repeat_rows,
       (SELECT count(DISTINCT id) FROM ozon_order) AS ids, (SELECT count(*) FROM (SELECT DISTINCT id, extracted_at FROM ozon_order)) AS versions,
       (SELECT count(*) FROM (SELECT id, extracted_at FROM (SELECT DISTINCT * FROM ozon_order) GROUP BY 1, 2 HAVING count(*) > 1)) AS conflicting_versions
UNION ALL
SELECT 'ozon_order_position' AS table_name, (SELECT count(*) FROM ozon_order_position) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ozon_order_position)) AS distinct_rows,
       (SELECT count(*) FROM ozon_order_position) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ozon_order_position)) AS repeat_rows,
       (SELECT count(DISTINCT id) FROM ozon_order_position) AS ids, (SELECT count(*) FROM (SELECT DISTINCT id, extracted_at FROM ozon_order_position)) AS versions,
       (SELECT count(*) FROM (SELECT id, extracted_at FROM (SELECT DISTINCT * FROM ozon_order_position) GROUP BY 1, 2 HAVING count(*) > 1)) AS conflicting_versions
UNION ALL
SELECT 'ozon_order_return' AS table_name, (SELECT count(*) FROM ozon_order_return) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ozon_order_return)) AS distinct_rows,
       (SELECT count(*) FROM ozon_order_return) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ozon_order_return)) AS repeat_rows,
       (SELECT count(DISTINCT id) FROM ozon_order_return) AS ids, (SELECT count(*) FROM (SELECT DISTINCT id, extracted_at FROM ozon_order_return)) AS versions,
       (SELECT count(*) FROM (SELECT id, extracted_at FROM (SELECT DISTINCT * FROM ozon_order_return) GROUP BY 1, 2 HAVING count(*) > 1)) AS conflicting_versions
