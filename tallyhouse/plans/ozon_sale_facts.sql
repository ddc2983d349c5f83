-- Ozon sale facts of one load, one row per key.
WITH ozon_o AS (
    SELECT id, orderNumber, fromD, toD, totalPrice, ozonStatus, coalesce(customerId, -1) AS customerId, postingNumber
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, orderNumber DESC NULLS LAST, fromD DESC NULLS LAST, toD DESC NULLS LAST, totalPrice DESC NULLS LAST, ozonStatus DESC NULLS LAST, customerId DESC NULLS LAST, postingNumber DESC NULLS LAST) AS rn
          FROM ozon_order WHERE orderNumber IS NOT NULL AND fromD IS NOT NULL AND totalPrice IS NOT NULL AND postingNumber IS NOT NULL)
    WHERE rn = 1 AND fromD >= TIMESTAMP '2020-01-01 00:00:00'
),
ozon_l AS (
    SELECT id, goodId, totalPrice, coalesce(salePrice, totalPrice) AS salePrice, marketPrice, orderId, currencyCode, count
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, goodId DESC NULLS LAST, totalPrice DESC NULLS LAST, salePrice DESC NULLS LAST, marketPrice DESC NULLS LAST, orderId DESC NULLS LAST, currencyCode DESC NULLS LAST, count DESC NULLS LAST) AS rn FROM ozon_order_position)
    WHERE rn = 1 AND orderId IN (SELECT id FROM ozon_order WHERE fromD >= TIMESTAMP '2020-01-01 00:00:00')
),
sale_cand AS (
    SELECT (('0x' || substr(md5((CASE WHEN (o.orderNumber) IS NULL THEN '-' ELSE length((o.orderNumber)::VARCHAR)::VARCHAR || ':' || (o.orderNumber)::VARCHAR END) || (CASE WHEN (o.postingNumber) IS NULL THEN '-' ELSE length((o.postingNumber)::VARCHAR)::VARCHAR || ':' || (o.postingNumber)::VARCHAR END) || (CASE WHEN (l.goodId) IS NULL THEN '-' ELSE length((l.goodId)::VARCHAR)::VARCHAR || ':' || (l.goodId)::VARCHAR END)), 1, 16))::UBIGINT)::DECIMAL(20,0) AS id, o.orderNumber, o.postingNumber, o.fromD AS orderDate,
           o.toD AS endDate, coalesce(t.id, 0) AS typeId, o.customerId, l.goodId AS positionId, l.totalPrice AS price,
           l.salePrice, l.marketPrice, l.count, TIMESTAMP '2025-02-01 00:00:00' AS updateDate
    FROM ozon_l l JOIN ozon_o o ON l.orderId = o.id
    LEFT JOIN (SELECT * FROM order_types WHERE src = 'OZON') t ON t.name = o.ozonStatus
    WHERE o.ozonStatus IS NOT NULL AND o.ozonStatus <> 'cancelled' AND l.totalPrice > 0
)
SELECT id, orderNumber, postingNumber, orderDate, endDate, typeId, customerId, positionId, price, salePrice, marketPrice, count, updateDate
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY orderNumber DESC NULLS LAST, postingNumber DESC NULLS LAST, orderDate DESC NULLS LAST, endDate DESC NULLS LAST, typeId DESC NULLS LAST, customerId DESC NULLS LAST, positionId DESC NULLS LAST, price DESC NULLS LAST, salePrice DESC NULLS LAST, marketPrice DESC NULLS LAST, count DESC NULLS LAST) AS rn FROM sale_cand)
WHERE rn = 1
