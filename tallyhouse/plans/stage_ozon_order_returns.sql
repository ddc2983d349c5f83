-- Current Ozon return records of postings inside the cursor, bound by name.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY
        extracted_at DESC NULLS LAST, goodId DESC NULLS LAST, marketPrice DESC NULLS LAST, orderId DESC NULLS LAST,
        count DESC NULLS LAST, returnId DESC NULLS LAST) AS rn
    FROM ozon_order_return
)
SELECT id, goodId, marketPrice, count, orderId, returnId, extracted_at AS updateDate
FROM ranked
WHERE rn = 1 AND orderId IN (SELECT id FROM ozon_order WHERE fromD >= TIMESTAMP '2020-01-01 00:00:00')
