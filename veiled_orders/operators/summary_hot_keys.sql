WITH o AS (
    SELECT coalesce(o.order_id, '') AS k, count(*) AS summary_orders
    FROM shop_orders o LEFT JOIN customers c ON coalesce(c.customer_id, '') = coalesce(o.customer_id, '') GROUP BY 1
), i AS (
    SELECT coalesce(i.order_id, '') AS k, count(*) AS summary_items
    FROM order_items i
    LEFT JOIN products p ON coalesce(p.product_id, '') = coalesce(i.product_id, '')
    LEFT JOIN product_category_translation t USING (product_category_name)
    LEFT JOIN sellers s ON coalesce(s.seller_id, '') = coalesce(i.seller_id, '')
    GROUP BY 1
), counts AS (
    SELECT k, count(*) FILTER (t = 'o') AS order_rows, count(*) FILTER (t = 'i') AS item_rows,
           count(*) FILTER (t = 'p') AS payment_rows, count(*) FILTER (t = 'r') AS review_rows
    FROM (
        SELECT 'o' AS t, coalesce(order_id, '') AS k FROM shop_orders
        UNION ALL SELECT 'i', coalesce(order_id, '') FROM order_items
        UNION ALL SELECT 'p', coalesce(order_id, '') FROM order_payments
        UNION ALL SELECT 'r', coalesce(order_id, '') FROM order_reviews
    ) GROUP BY k
)
SELECT sha256(k || '$SALT') AS order_id_hash, order_rows, item_rows, payment_rows, review_rows, summary_rows, summary_rows > $HOT_THRESHOLD AS hot
FROM (
    SELECT *, CAST(summary_orders * coalesce(summary_items, 1) * greatest(payment_rows, 1) * greatest(review_rows, 1) AS BIGINT) AS summary_rows
    FROM counts JOIN o USING (k) LEFT JOIN i USING (k)
)
