-- Monthly sale and return value from the fact table of one load.
WITH f AS (
WITH wb_o AS (
    SELECT id, orderNumber, fromD, toD, totalPrice, wbStatus, wbOrderCustomerStatus, coalesce(customerId, -1) AS customerId, postingNumber
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, orderNumber DESC NULLS LAST, fromD DESC NULLS LAST, toD DESC NULLS LAST, totalPrice DESC NULLS LAST, wbStatus DESC NULLS LAST, wbOrderCustomerStatus DESC NULLS LAST, customerId DESC NULLS LAST, postingNumber DESC NULLS LAST) AS rn
          FROM wb_order WHERE orderNumber IS NOT NULL AND fromD IS NOT NULL AND totalPrice IS NOT NULL AND postingNumber IS NOT NULL)
    WHERE rn = 1 AND fromD >= TIMESTAMP '2020-01-01 00:00:00'
),
wb_l AS (
    SELECT id, goodId, totalPrice, coalesce(salePrice, totalPrice) AS salePrice, marketPrice, orderId, currencyCode, count
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, goodId DESC NULLS LAST, totalPrice DESC NULLS LAST, salePrice DESC NULLS LAST, marketPrice DESC NULLS LAST, orderId DESC NULLS LAST, currencyCode DESC NULLS LAST, count DESC NULLS LAST) AS rn FROM wb_order_position)
    WHERE rn = 1 AND orderId IN (SELECT id FROM wb_order WHERE fromD >= TIMESTAMP '2020-01-01 00:00:00')
),
wb_cand AS (
    SELECT (('0x' || substr(md5((CASE WHEN (o.orderNumber) IS NULL THEN '-' ELSE length((o.orderNumber)::VARCHAR)::VARCHAR || ':' || (o.orderNumber)::VARCHAR END) || (CASE WHEN (o.postingNumber) IS NULL THEN '-' ELSE length((o.postingNumber)::VARCHAR)::VARCHAR || ':' || (o.postingNumber)::VARCHAR END) || (CASE WHEN (l.goodId) IS NULL THEN '-' ELSE length((l.goodId)::VARCHAR)::VARCHAR || ':' || (l.goodId)::VARCHAR END)), 1, 16))::UBIGINT)::DECIMAL(20,0) AS id, o.orderNumber, o.postingNumber, o.fromD AS orderDate,
           o.toD AS endDate, t.id AS typeId, o.customerId, l.goodId AS positionId, l.totalPrice AS price, l.salePrice,
           l.marketPrice, l.count, TIMESTAMP '2025-02-01 00:00:00' AS updateDate
    FROM wb_l l JOIN wb_o o ON l.orderId = o.id
    JOIN order_types t ON t.name = o.wbStatus AND t.status = o.wbOrderCustomerStatus
    WHERE l.totalPrice > 0
),
ozon_o AS (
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
ozon_r AS (
    SELECT id, goodId, marketPrice, count, orderId, returnId
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, goodId DESC NULLS LAST,
              marketPrice DESC NULLS LAST, orderId DESC NULLS LAST, count DESC NULLS LAST, returnId DESC NULLS LAST) AS rn
          FROM ozon_order_return)
    WHERE rn = 1 AND orderId IN (SELECT id FROM ozon_order WHERE fromD >= TIMESTAMP '2020-01-01 00:00:00')
),
sale_cand AS (
    SELECT (('0x' || substr(md5((CASE WHEN (o.orderNumber) IS NULL THEN '-' ELSE length((o.orderNumber)::VARCHAR)::VARCHAR || ':' || (o.orderNumber)::VARCHAR END) || (CASE WHEN (o.postingNumber) IS NULL THEN '-' ELSE length((o.postingNumber)::VARCHAR)::VARCHAR || ':' || (o.postingNumber)::VARCHAR END) || (CASE WHEN (l.goodId) IS NULL THEN '-' ELSE length((l.goodId)::VARCHAR)::VARCHAR || ':' || (l.goodId)::VARCHAR END)), 1, 16))::UBIGINT)::DECIMAL(20,0) AS id, o.orderNumber, o.postingNumber, o.fromD AS orderDate,
           o.toD AS endDate, coalesce(t.id, 0) AS typeId, o.customerId, l.goodId AS positionId, l.totalPrice AS price,
           l.salePrice, l.marketPrice, l.count, TIMESTAMP '2025-02-01 00:00:00' AS updateDate
    FROM ozon_l l JOIN ozon_o o ON l.orderId = o.id
    LEFT JOIN (SELECT * FROM order_types WHERE src = 'OZON') t ON t.name = o.ozonStatus
    WHERE o.ozonStatus IS NOT NULL AND o.ozonStatus <> 'cancelled' AND l.totalPrice > 0
),
ret_groups AS (
    SELECT o.orderNumber, o.postingNumber, o.fromD, o.toD, o.customerId, r.goodId, l.totalPrice AS price, l.salePrice,
           r.marketPrice, count(r.count)::INTEGER AS count, max(r.returnId) AS returnId
    FROM ozon_r r JOIN ozon_o o ON o.id = r.orderId
    JOIN ozon_l l ON l.orderId = o.id AND l.goodId = r.goodId AND l.totalPrice > 0
    GROUP BY ALL
), ret_cand AS (
    SELECT (('0x' || substr(md5((CASE WHEN (orderNumber) IS NULL THEN '-' ELSE length((orderNumber)::VARCHAR)::VARCHAR || ':' || (orderNumber)::VARCHAR END) || (CASE WHEN (postingNumber) IS NULL THEN '-' ELSE length((postingNumber)::VARCHAR)::VARCHAR || ':' || (postingNumber)::VARCHAR END) || (CASE WHEN (goodId) IS NULL THEN '-' ELSE length((goodId)::VARCHAR)::VARCHAR || ':' || (goodId)::VARCHAR END) || (CASE WHEN (returnId) IS NULL THEN '-' ELSE length((returnId)::VARCHAR)::VARCHAR || ':' || (returnId)::VARCHAR END)), 1, 16))::UBIGINT)::DECIMAL(20,0) AS id, orderNumber, postingNumber, fromD AS orderDate,
           toD AS endDate, 16 AS typeId, customerId, goodId AS positionId, price, salePrice, marketPrice, count,
           TIMESTAMP '2025-02-01 00:00:00' AS updateDate
    FROM ret_groups
),
all_cand AS (SELECT * FROM wb_cand UNION ALL SELECT * FROM sale_cand UNION ALL SELECT * FROM ret_cand)
SELECT id, orderNumber, postingNumber, orderDate, endDate, typeId, customerId, positionId, price, salePrice, marketPrice, count, updateDate
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY orderNumber DESC NULLS LAST, postingNumber DESC NULLS LAST, orderDate DESC NULLS LAST, endDate DESC NULLS LAST, typeId DESC NULLS LAST, customerId DESC NULLS LAST, positionId DESC NULLS LAST, price DESC NULLS LAST, salePrice DESC NULLS LAST, marketPrice DESC NULLS LAST, count DESC NULLS LAST) AS rn FROM all_cand)
WHERE rn = 1
)
SELECT date_trunc('month', orderDate)::DATE AS month,
       sum((typeId <> 16)::INTEGER)::BIGINT AS sale_rows, sum((typeId = 16)::INTEGER)::BIGINT AS return_rows,
       coalesce(sum(CASE WHEN typeId <> 16 THEN price::DOUBLE END), 0.0) AS sale_value,
       coalesce(sum(CASE WHEN typeId = 16 THEN price::DOUBLE END), 0.0) AS return_value,
       coalesce(sum(CASE WHEN typeId = 16 THEN count END), 0)::BIGINT AS returned_count,
       coalesce(sum(CASE WHEN typeId <> 16 THEN price::DOUBLE END), 0.0) - coalesce(sum(CASE WHEN typeId = 16 THEN price::DOUBLE END), 0.0) AS net_value
FROM f GROUP BY 1
