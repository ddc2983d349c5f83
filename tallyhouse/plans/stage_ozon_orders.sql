-- Current Ozon postings, ranked as the WB ones.
WITH valid AS (
    SELECT * FROM ozon_order
    WHERE orderNumber IS NOT NULL AND fromD IS NOT NULL AND totalPrice IS NOT NULL AND postingNumber IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY
        extracted_at DESC NULLS LAST, orderNumber DESC NULLS LAST, fromD DESC NULLS LAST, toD DESC NULLS LAST,
        totalPrice DESC NULLS LAST, ozonStatus DESC NULLS LAST, customerId DESC NULLS LAST,
        postingNumber DESC NULLS LAST) AS rn
    FROM valid
)
SELECT id, orderNumber, fromD, toD, totalPrice, ozonStatus,
       coalesce(customerId, -1) AS customerId, postingNumber, extracted_at AS updateDate
FROM ranked
WHERE rn = 1 AND fromD >= TIMESTAMP '2020-01-01 00:00:00'
