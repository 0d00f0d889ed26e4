WITH keyed AS (
    SELECT 'customers' AS table_name, customer_id AS key_text, customer_id = '' AS empty_part FROM customers
    UNION ALL SELECT 'sellers', seller_id, seller_id = '' FROM sellers
    UNION ALL SELECT 'products', product_id, product_id = '' FROM products
    UNION ALL SELECT 'product_category_translation', product_category_name, product_category_name = '' FROM product_category_translation
    UNION ALL SELECT 'shop_orders', order_id, order_id = '' FROM shop_orders
    UNION ALL SELECT 'order_items', order_id || '|' || CAST(order_item_id AS VARCHAR), order_id = '' FROM order_items
    UNION ALL SELECT 'order_payments', order_id || '|' || CAST(payment_sequential AS VARCHAR), order_id = '' FROM order_payments
    UNION ALL SELECT 'order_reviews', review_id, review_id = '' FROM order_reviews
),
groups AS (
    SELECT table_name, key_text, count(*) AS rows, bool_or(coalesce(empty_part, false)) AS empty_part
    FROM keyed GROUP BY 1, 2
)
SELECT table_name, key_text, rows,
       CASE WHEN key_text IS NULL THEN 'null' WHEN empty_part THEN 'empty' ELSE 'repeated' END AS reason
FROM groups
WHERE key_text IS NULL OR empty_part OR rows > 1
