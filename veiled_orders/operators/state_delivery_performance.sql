WITH joined AS (
    SELECT c.customer_state, d.days, d.punctual
    FROM $SQL(delivery_measures) d
    LEFT JOIN customers c ON coalesce(c.customer_id, '') = d.customer_key
)
SELECT customer_state,
       count(*) AS orders,
       count(days) AS delivered_orders,
       count(*) FILTER (WHERE punctual) AS on_time_orders,
       count(*) FILTER (WHERE NOT punctual) AS late_orders,
       CAST(CASE WHEN count(days) = 0 THEN NULL
                 ELSE sign(sum(days)) * ((200 * abs(sum(days)) + count(days)) // (2 * count(days))) / 100 END
            AS DECIMAL(10, 2)) AS average_delivery_days
FROM joined
GROUP BY 1
