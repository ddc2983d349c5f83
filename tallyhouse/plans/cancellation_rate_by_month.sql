-- Cancelled and unknown-status shares of current postings per month.
WITH wb_p AS (
    SELECT id, orderNumber, fromD, toD, totalPrice, wbStatus, wbOrderCustomerStatus, coalesce(customerId, -1) AS customerId, postingNumber
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, orderNumber DESC NULLS LAST, fromD DESC NULLS LAST, toD DESC NULLS LAST, totalPrice DESC NULLS LAST, wbStatus DESC NULLS LAST, wbOrderCustomerStatus DESC NULLS LAST, customerId DESC NULLS LAST, postingNumber DESC NULLS LAST) AS rn FROM wb_order WHERE orderNumber IS NOT NULL AND fromD IS NOT NULL AND totalPrice IS NOT NULL AND postingNumber IS NOT NULL) WHERE rn = 1 AND fromD >= TIMESTAMP '2020-01-01 00:00:00'
), ozon_p AS (
    SELECT id, orderNumber, fromD, toD, totalPrice, ozonStatus, coalesce(customerId, -1) AS customerId, postingNumber
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, orderNumber DESC NULLS LAST, fromD DESC NULLS LAST, toD DESC NULLS LAST, totalPrice DESC NULLS LAST, ozonStatus DESC NULLS LAST, customerId DESC NULLS LAST, postingNumber DESC NULLS LAST) AS rn FROM ozon_order WHERE orderNumber IS NOT NULL AND fromD IS NOT NULL AND totalPrice IS NOT NULL AND postingNumber IS NOT NULL) WHERE rn = 1 AND fromD >= TIMESTAMP '2020-01-01 00:00:00'
), wb_l AS (
    SELECT id, goodId, totalPrice, coalesce(salePrice, totalPrice) AS salePrice, marketPrice, orderId, currencyCode, count
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, goodId DESC NULLS LAST, totalPrice DESC NULLS LAST, salePrice DESC NULLS LAST, marketPrice DESC NULLS LAST, orderId DESC NULLS LAST, currencyCode DESC NULLS LAST, count DESC NULLS LAST) AS rn FROM wb_order_position) WHERE rn = 1 AND orderId IN (SELECT id FROM wb_order WHERE fromD >= TIMESTAMP '2020-01-01 00:00:00')
), ozon_l AS (
    SELECT id, goodId, totalPrice, coalesce(salePrice, totalPrice) AS salePrice, marketPrice, orderId, currencyCode, count
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, goodId DESC NULLS LAST, totalPrice DESC NULLS LAST, salePrice DESC NULLS LAST, marketPrice DESC NULLS LAST, orderId DESC NULLS LAST, currencyCode DESC NULLS LAST, count DESC NULLS LAST) AS rn FROM ozon_order_position) WHERE rn = 1 AND orderId IN (SELECT id FROM ozon_order WHERE fromD >= TIMESTAMP '2020-01-01 00:00:00')
), ozon_r AS (
    SELECT id, goodId, marketPrice, count, orderId, returnId
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, goodId DESC NULLS LAST, marketPrice DESC NULLS LAST, orderId DESC NULLS LAST, count DESC NULLS LAST, returnId DESC NULLS LAST) AS rn FROM ozon_order_return) WHERE rn = 1 AND orderId IN (SELECT id FROM ozon_order WHERE fromD >= TIMESTAMP '2020-01-01 00:00:00')
), posts AS (
    SELECT 'WB' AS marketplace, id, orderNumber, fromD, toD, totalPrice, customerId, postingNumber,
           wbStatus AS status_name, wbOrderCustomerStatus AS status_detail,
           (wbStatus IS NOT NULL AND wbStatus <> 'cancel') AS selling, coalesce(wbStatus = 'cancel', false) AS cancelled
    FROM wb_p
    UNION ALL
    SELECT 'OZON', id, orderNumber, fromD, toD, totalPrice, customerId, postingNumber, ozonStatus, NULL::VARCHAR,
           (ozonStatus IS NOT NULL AND ozonStatus <> 'cancelled'), coalesce(ozonStatus = 'cancelled', false)
    FROM ozon_p
), lines AS (
    SELECT 'WB' AS marketplace, * FROM wb_l UNION ALL SELECT 'OZON' AS marketplace, * FROM ozon_l
), sold AS (
    SELECT l.*, p.fromD, p.customerId FROM lines l JOIN posts p ON p.marketplace = l.marketplace AND p.id = l.orderId
    WHERE l.totalPrice > 0 AND p.selling
)
SELECT marketplace, date_trunc('month', fromD)::DATE AS month, count(*) AS postings,
       sum(cancelled::INTEGER)::BIGINT AS cancelled, sum((status_name IS NULL)::INTEGER)::BIGINT AS unknown,
       (sum(cancelled::INTEGER) / count(*))::DOUBLE AS rate
FROM posts GROUP BY 1, 2
