-- Orders and average order payment per customer state; half-away-from-zero rounding done on
-- integer cents so no floating-point step can move a boundary.
WITH pay AS (
    SELECT coalesce(order_id, '') AS order_key, sum(payment_value) AS order_payment
    FROM order_payments
    GROUP BY 1
),
joined AS (
    SELECT c.customer_state, pay.order_payment
    FROM shop_orders o
    LEFT JOIN customers c ON coalesce(o.customer_id, '') = coalesce(c.customer_id, '')
    LEFT JOIN pay ON pay.order_key = coalesce(o.order_id, '')
),
agg AS (
    SELECT customer_state,
           count(*) AS n,
           CAST(sum(order_payment) * 100 AS HUGEINT) AS cents,
           count(order_payment) AS k
    FROM joined
    GROUP BY customer_state
)
SELECT customer_state,
       CAST(n AS INTEGER) AS total_orders,
       CAST(CASE WHEN k = 0 THEN NULL
                 ELSE sign(cents) * ((2 * abs(cents) + k) // (2 * k)) / 100 END AS DECIMAL(10, 2)) AS average_payment
FROM agg
