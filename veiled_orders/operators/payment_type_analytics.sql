SELECT payment_type,
       CAST(n AS INTEGER) AS transactions,
       CAST(CASE WHEN k = 0 THEN NULL ELSE sign(c) * ((2 * abs(c) + k) // (2 * k)) / 100 END AS DECIMAL(10, 2)) AS average_amount
FROM (
    SELECT payment_type, count(*) AS n, CAST(sum(payment_value) * 100 AS HUGEINT) AS c, count(payment_value) AS k
    FROM order_payments
    GROUP BY 1
)
