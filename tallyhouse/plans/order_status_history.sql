-- Type-2 history of posting statuses from extract versions.
WITH wb_v AS (
    SELECT id, extracted_at, wbStatus AS status_name, wbOrderCustomerStatus AS status_detail FROM (
        SELECT *, row_number() OVER (PARTITION BY id, extracted_at ORDER BY orderNumber DESC NULLS LAST, fromD DESC NULLS LAST, toD DESC NULLS LAST, totalPrice DESC NULLS LAST, wbStatus DESC NULLS LAST, wbOrderCustomerStatus DESC NULLS LAST, customerId DESC NULLS LAST, postingNumber DESC NULLS LAST) AS rn FROM wb_order) WHERE rn = 1
), wb_s AS (
    SELECT *, lag(status_name) OVER w AS pn, lag(status_detail) OVER w AS pd, row_number() OVER w AS k
    FROM wb_v WINDOW w AS (PARTITION BY id ORDER BY extracted_at)
), wb_runs AS (
    SELECT 'WB' AS marketplace, id, extracted_at AS valid_from, status_name, status_detail FROM wb_s
    WHERE k = 1 OR status_name IS DISTINCT FROM pn OR status_detail IS DISTINCT FROM pd
),
ozon_v AS (
    SELECT id, extracted_at, ozonStatus AS status_name, NULL::VARCHAR AS status_detail FROM (
        SELECT *, row_number() OVER (PARTITION BY id, extracted_at ORDER BY orderNumber DESC NULLS LAST, fromD DESC NULLS LAST, toD DESC NULLS LAST, totalPrice DESC NULLS LAST, ozonStatus DESC NULLS LAST, customerId DESC NULLS LAST, postingNumber DESC NULLS LAST) AS rn FROM ozon_order) WHERE rn = 1
), ozon_s AS (
    SELECT *, lag(status_name) OVER w AS pn, lag(status_detail) OVER w AS pd, row_number() OVER w AS k
    FROM ozon_v WINDOW w AS (PARTITION BY id ORDER BY extracted_at)
), ozon_runs AS (
    SELECT 'OZON' AS marketplace, id, extracted_at AS valid_from, status_name, status_detail FROM ozon_s
    WHERE k = 1 OR status_name IS DISTINCT FROM pn OR status_detail IS DISTINCT FROM pd
), runs AS (SELECT * FROM wb_runs UNION ALL SELECT * FROM ozon_runs)
SELECT marketplace, id, valid_from, lead(valid_from) OVER (PARTITION BY marketplace, id ORDER BY valid_from) AS valid_to,
       status_name, status_detail,
       lead(valid_from) OVER (PARTITION BY marketplace, id ORDER BY valid_from) IS NULL AS is_current
FROM runs
