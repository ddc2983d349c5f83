-- Current line versions whose posting id never appears in the extracts.
SELECT 'WB' AS marketplace, id, orderId, goodId, totalPrice, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, goodId DESC NULLS LAST, totalPrice DESC NULLS LAST, salePrice DESC NULLS LAST, marketPrice DESC NULLS LAST, orderId DESC NULLS LAST, currencyCode DESC NULLS LAST, count DESC NULLS LAST) AS rn FROM wb_order_position)
WHERE rn = 1 AND orderId NOT IN (SELECT id FROM wb_order WHERE id IS NOT NULL)
UNION ALL
SELECT 'OZON' AS marketplace, id, orderId, goodId, totalPrice, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, goodId DESC NULLS LAST, totalPrice DESC NULLS LAST, salePrice DESC NULLS LAST, marketPrice DESC NULLS LAST, orderId DESC NULLS LAST, currencyCode DESC NULLS LAST, count DESC NULLS LAST) AS rn FROM ozon_order_position)
WHERE rn = 1 AND orderId NOT IN (SELECT id FROM ozon_order WHERE id IS NOT NULL)
