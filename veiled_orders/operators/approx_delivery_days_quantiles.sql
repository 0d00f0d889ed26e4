-- Exact q-quantiles: the value at rank ceil(q * n) of each state's delivery days.
WITH joined AS (
    SELECT c.customer_state, d.days
    FROM $SQL(delivery_measures) d
    LEFT JOIN customers c ON coalesce(c.customer_id, '') = d.customer_key
),
ranked AS (
    SELECT customer_state, days,
           row_number() OVER (PARTITION BY customer_state ORDER BY days) AS rk,
           count(*) OVER (PARTITION BY customer_state) AS n
    FROM joined WHERE days IS NOT NULL
),
q AS (
    SELECT customer_state,
           max(days) FILTER (WHERE rk = ceil(0.5 * n)) AS p50,
           max(days) FILTER (WHERE rk = ceil(0.9 * n)) AS p90
    FROM ranked GROUP BY 1
)
SELECT s.customer_state, count(j.days) AS delivered_orders,
       CAST(any_value(q.p50) AS INTEGER) AS p50_delivery_days, CAST(any_value(q.p90) AS INTEGER) AS p90_delivery_days
FROM joined j
JOIN (SELECT DISTINCT customer_state FROM joined) s ON s.customer_state IS NOT DISTINCT FROM j.customer_state
LEFT JOIN q ON q.customer_state IS NOT DISTINCT FROM s.customer_state
GROUP BY s.customer_state
