-- Returns of each order month by the months after which they appeared, with running totals.
WITH postings AS (
    SELECT id, orderNumber, fromD, toD, totalPrice, ozonStatus, coalesce(customerId, -1) AS customerId, postingNumber
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, orderNumber DESC NULLS LAST, fromD DESC NULLS LAST, toD DESC NULLS LAST, totalPrice DESC NULLS LAST, ozonStatus DESC NULLS LAST, customerId DESC NULLS LAST, postingNumber DESC NULLS LAST) AS rn
          FROM ozon_order WHERE orderNumber IS NOT NULL AND fromD IS NOT NULL AND totalPrice IS NOT NULL AND postingNumber IS NOT NULL)
    WHERE rn = 1 AND fromD >= TIMESTAMP '2020-01-01 00:00:00'
),
months AS (SELECT id, date_trunc('month', fromD) AS order_month FROM postings),
seen AS (SELECT id, date_trunc('month', min(extracted_at)) AS seen_month FROM ozon_order_return GROUP BY id),
returns AS (
    SELECT id, orderId, marketPrice
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST, goodId DESC NULLS LAST,
              marketPrice DESC NULLS LAST, orderId DESC NULLS LAST, count DESC NULLS LAST, returnId DESC NULLS LAST) AS rn
          FROM ozon_order_return)
    WHERE rn = 1
),
monthly AS (
    SELECT m.order_month, greatest(date_diff('month', m.order_month, s.seen_month), 0)::INTEGER AS months_after,
           count(*) AS returns, sum(r.marketPrice::DOUBLE) AS value
    FROM returns r JOIN months m ON m.id = r.orderId JOIN seen s ON s.id = r.id GROUP BY ALL
),
totals AS (SELECT order_month, count(*) AS postings FROM months GROUP BY order_month)
SELECT order_month::DATE AS order_month, months_after, returns, value,
       sum(returns) OVER (PARTITION BY order_month ORDER BY months_after)::BIGINT AS returns_to_date,
       sum(value) OVER (PARTITION BY order_month ORDER BY months_after) AS value_to_date, postings,
       sum(returns) OVER (PARTITION BY order_month ORDER BY months_after)::DOUBLE / postings AS rate_to_date
FROM monthly JOIN totals USING (order_month)
