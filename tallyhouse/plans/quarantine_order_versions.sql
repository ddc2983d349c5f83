-- Distinct raw posting versions missing a required column.
SELECT 'WB' AS marketplace, id, extracted_at, concat_ws(',', CASE WHEN orderNumber IS NULL THEN 'orderNumber' END,
       CASE WHEN fromD IS NULL THEN 'fromD' END, CASE WHEN totalPrice IS NULL THEN 'totalPrice' END,
       CASE WHEN postingNumber IS NULL THEN 'postingNumber' END) AS null_columns
FROM (SELECT DISTINCT * FROM wb_order)
WHERE orderNumber IS NULL OR fromD IS NULL OR totalPrice IS NULL OR postingNumber IS NULL
UNION ALL
SELECT 'OZON', id, extracted_at, concat_ws(',', CASE WHEN orderNumber IS NULL THEN 'orderNumber' END,
       CASE WHEN fromD IS NULL THEN 'fromD' END, CASE WHEN totalPrice IS NULL THEN 'totalPrice' END,
       CASE WHEN postingNumber IS NULL THEN 'postingNumber' END)
FROM (SELECT DISTINCT * FROM ozon_order)
WHERE orderNumber IS NULL OR fromD IS NULL OR totalPrice IS NULL OR postingNumber IS NULL
