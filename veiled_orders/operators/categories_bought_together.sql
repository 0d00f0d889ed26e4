WITH bought AS (
    SELECT DISTINCT coalesce(c.customer_unique_id, '') AS person, p.product_category_name AS category
    FROM order_items i
    JOIN products p ON coalesce(p.product_id, '') = coalesce(i.product_id, '')
    JOIN shop_orders o ON coalesce(o.order_id, '') = coalesce(i.order_id, '')
    JOIN customers c ON coalesce(c.customer_id, '') = coalesce(o.customer_id, '')
    WHERE p.product_category_name IS NOT NULL
), people AS (
    SELECT category, count(*) AS n FROM bought GROUP BY category
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS people_both, pa.n AS people_a, pb.n AS people_b,
       count(*) * (SELECT count(DISTINCT person) FROM bought)::DOUBLE / (pa.n::DOUBLE * pb.n) AS lift
FROM bought a JOIN bought b ON a.person = b.person AND a.category < b.category
JOIN people pa ON pa.category = a.category JOIN people pb ON pb.category = b.category
GROUP BY a.category, b.category, pa.n, pb.n
