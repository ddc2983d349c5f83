-- Postings with versions landed after their month's run had been loaded.
SELECT 'WB' AS marketplace, d.id, c.cut, sum((d.extracted_at >= c.cut)::INTEGER)::BIGINT AS missed_versions,
       max(d.extracted_at) AS last_extracted_at, max(CASE WHEN d.extracted_at < c.cut THEN d.extracted_at END) AS loaded_extracted_at
FROM (SELECT DISTINCT * FROM wb_order WHERE fromD >= TIMESTAMP '2020-01-01 00:00:00') d
JOIN (SELECT id, (date_trunc('month', fromD) + INTERVAL 1 MONTH + INTERVAL 1 DAY)::TIMESTAMP AS cut
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, orderNumber DESC NULLS LAST, fromD DESC NULLS LAST, toD DESC NULLS LAST, totalPrice DESC NULLS LAST, wbStatus DESC NULLS LAST, wbOrderCustomerStatus DESC NULLS LAST, customerId DESC NULLS LAST, postingNumber DESC NULLS LAST) AS rn FROM (SELECT DISTINCT * FROM wb_order WHERE fromD >= TIMESTAMP '2020-01-01 00:00:00'))
      WHERE rn = 1) c ON c.id = d.id
GROUP BY 1, 2, 3 HAVING sum((d.extracted_at >= c.cut)::INTEGER) > 0
UNION ALL
SELECT 'OZON' AS marketplace, d.id, c.cut, sum((d.extracted_at >= c.cut)::INTEGER)::BIGINT AS missed_versions,
       max(d.extracted_at) AS last_extracted_at, max(CASE WHEN d.extracted_at < c.cut THEN d.extracted_at END) AS loaded_extracted_at
FROM (SELECT DISTINCT * FROM ozon_order WHERE fromD >= TIMESTAMP '2020-01-01 00:00:00') d
JOIN (SELECT id, (date_trunc('month', fromD) + INTERVAL 1 MONTH + INTERVAL 1 DAY)::TIMESTAMP AS cut
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, orderNumber DESC NULLS LAST, fromD DESC NULLS LAST, toD DESC NULLS LAST, totalPrice DESC NULLS LAST, ozonStatus DESC NULLS LAST, customerId DESC NULLS LAST, postingNumber DESC NULLS LAST) AS rn FROM (SELECT DISTINCT * FROM ozon_order WHERE fromD >= TIMESTAMP '2020-01-01 00:00:00'))
      WHERE rn = 1) c ON c.id = d.id
GROUP BY 1, 2, 3 HAVING sum((d.extracted_at >= c.cut)::INTEGER) > 0
