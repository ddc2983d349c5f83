-- Current ozon lines of postings with an extract row ordered at or after the cursor.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY
        extracted_at DESC NULLS LAST, goodId DESC NULLS LAST, totalPrice DESC NULLS LAST, salePrice DESC NULLS LAST,
        marketPrice DESC NULLS LAST, orderId DESC NULLS LAST, currencyCode DESC NULLS LAST, count DESC NULLS LAST) AS rn
    FROM ozon_order_position
)
SELECT id, goodId, totalPrice, coalesce(salePrice, totalPrice) AS salePrice, marketPrice, orderId,
       currencyCode, count, extracted_at AS updateDate
FROM ranked
WHERE rn = 1 AND orderId IN (SELECT id FROM ozon_order WHERE fromD >= TIMESTAMP '2020-01-01 00:00:00')
