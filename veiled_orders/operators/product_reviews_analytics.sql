WITH pairs AS (
    SELECT DISTINCT coalesce(order_id, '') AS order_key, coalesce(product_id, '') AS product_key FROM order_items
),
joined AS (
    SELECT p.product_category_name, r.review_score
    FROM order_reviews r
    JOIN pairs ON pairs.order_key = coalesce(r.order_id, '')
    LEFT JOIN products p ON coalesce(p.product_id, '') = pairs.product_key
),
agg AS (
    SELECT product_category_name, count(review_score) AS n, sum(review_score) AS s FROM joined GROUP BY 1
)
SELECT product_category_name,
       CAST(n AS INTEGER) AS total_reviews,
       CAST(CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100 END AS DECIMAL(3, 2)) AS average_rating
FROM agg
