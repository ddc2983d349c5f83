-- Line versions whose prices changed from the previous version.
SELECT 'WB' AS marketplace, id, extracted_at AS changed_at, ot AS old_total, totalPrice AS new_total, os AS old_sale, salePrice AS new_sale
FROM (SELECT *, lag(totalPrice) OVER w AS ot, lag(salePrice) OVER w AS os, row_number() OVER w AS k
      FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, extracted_at ORDER BY goodId DESC NULLS LAST, totalPrice DESC NULLS LAST, salePrice DESC NULLS LAST, marketPrice DESC NULLS LAST, orderId DESC NULLS LAST, currencyCode DESC NULLS LAST, count DESC NULLS LAST) AS rn FROM wb_order_position) WHERE rn = 1)
      WINDOW w AS (PARTITION BY id ORDER BY extracted_at))
WHERE k > 1 AND (totalPrice IS DISTINCT FROM ot OR salePrice IS DISTINCT FROM os)
UNION ALL
SELECT 'OZON' AS marketplace, id, extracted_at AS changed_at, ot AS old_total, totalPrice AS new_total, os AS old_sale, salePrice AS new_sale
FROM (SELECT *, lag(totalPrice) OVER w AS ot, lag(salePrice) OVER w AS os, row_number() OVER w AS k
      FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, extracted_at ORDER BY goodId DESC NULLS LAST, totalPrice DESC NULLS LAST, salePrice DESC NULLS LAST, marketPrice DESC NULLS LAST, orderId DESC NULLS LAST, currencyCode DESC NULLS LAST, count DESC NULLS LAST) AS rn FROM ozon_order_position) WHERE rn = 1)
      WINDOW w AS (PARTITION BY id ORDER BY extracted_at))
WHERE k > 1 AND (totalPrice IS DISTINCT FROM ot OR salePrice IS DISTINCT FROM os)
