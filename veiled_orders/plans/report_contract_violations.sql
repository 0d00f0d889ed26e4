-- Violations of the four reports before any NULL label: keys, widths, precisions and int counts.
WITH geo AS (
    SELECT customer_state AS k, total_orders AS n, average_payment AS v FROM $SQL(geo_analytics) g
),
prod AS (
    SELECT p.product_category_name AS k, p.n, p.v FROM (
        SELECT product_category_name, count(review_score) AS n,
               CASE WHEN count(review_score) = 0 THEN NULL
                    ELSE sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) / 100
               END AS v
        FROM (
            SELECT p.product_category_name, r.review_score
            FROM order_reviews r
            JOIN (SELECT DISTINCT coalesce(order_id, '') AS ok, coalesce(product_id, '') AS pk FROM order_items) pr
              ON pr.ok = coalesce(r.order_id, '')
            LEFT JOIN products p ON coalesce(p.product_id, '') = pr.pk
        ) GROUP BY 1
    ) p
),
pay AS (
    SELECT payment_type AS k, count(*) AS n,
           CASE WHEN count(payment_value) = 0 THEN NULL ELSE avg(payment_value) END AS v
    FROM order_payments GROUP BY 1
),
logi AS (SELECT CAST(id AS VARCHAR) AS k, average_shipping_days AS v FROM $SQL(logistics_delivery_analytics) l),
checks AS (
    SELECT 'geo_analytics' AS report, k, 'null_key' AS reason FROM geo WHERE k IS NULL
    UNION ALL SELECT 'geo_analytics', k, 'repeated_key' FROM geo WHERE k IN (SELECT k FROM geo GROUP BY k HAVING count(*) > 1)
    UNION ALL SELECT 'geo_analytics', k, 'too_long' FROM geo WHERE length(k) > 10
    UNION ALL SELECT 'geo_analytics', k, 'overflow' FROM geo WHERE abs(v) >= 1e8 OR n > 2147483647
    UNION ALL SELECT 'product_reviews_analytics', k, 'null_key' FROM prod WHERE k IS NULL
    UNION ALL SELECT 'product_reviews_analytics', k, 'repeated_key' FROM prod WHERE k IN (SELECT k FROM prod GROUP BY k HAVING count(*) > 1)
    UNION ALL SELECT 'product_reviews_analytics', k, 'too_long' FROM prod WHERE length(k) > 100
    UNION ALL SELECT 'product_reviews_analytics', k, 'overflow' FROM prod WHERE abs(v) >= 10 OR n > 2147483647
    UNION ALL SELECT 'payment_type_analytics', k, 'null_key' FROM pay WHERE k IS NULL
    UNION ALL SELECT 'payment_type_analytics', k, 'repeated_key' FROM pay WHERE k IN (SELECT k FROM pay GROUP BY k HAVING count(*) > 1)
    UNION ALL SELECT 'payment_type_analytics', k, 'too_long' FROM pay WHERE length(k) > 50
    UNION ALL SELECT 'payment_type_analytics', k, 'overflow' FROM pay WHERE abs(v) >= 1e8 OR n > 2147483647
    UNION ALL SELECT 'logistics_delivery_analytics', k, 'overflow' FROM logi WHERE abs(v) >= 1000
)
SELECT DISTINCT report, k AS key_text, reason FROM checks
