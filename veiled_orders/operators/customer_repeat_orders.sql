WITH per_person AS (
    SELECT coalesce(c.customer_unique_id, '') AS person, count(DISTINCT coalesce(o.order_id, '')) AS orders_per_person
    FROM shop_orders o
    JOIN customers c ON coalesce(c.customer_id, '') = coalesce(o.customer_id, '')
    GROUP BY 1
)
SELECT orders_per_person, count(*) AS people FROM per_person GROUP BY 1
