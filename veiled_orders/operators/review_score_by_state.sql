SELECT c.customer_state,
       count(*) AS reviews,
       count(r.review_score) AS scored_reviews,
       CAST(CASE WHEN count(r.review_score) = 0 THEN NULL
                 ELSE sign(sum(r.review_score)) * ((200 * abs(sum(r.review_score)) + count(r.review_score))
                      // (2 * count(r.review_score))) / 100 END AS DECIMAL(10, 2)) AS average_score
FROM order_reviews r
JOIN shop_orders o ON coalesce(o.order_id, '') = coalesce(r.order_id, '')
LEFT JOIN customers c ON coalesce(c.customer_id, '') = coalesce(o.customer_id, '')
GROUP BY 1
