SELECT table_name, column_name, CAST(rows AS BIGINT) AS rows, CAST(null_values AS BIGINT) AS null_values,
       CAST(empty_values AS BIGINT) AS empty_values
FROM (
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_values, count(*) FILTER (WHERE customer_id = '') AS empty_values FROM customers
    UNION ALL SELECT 'customers', 'customer_unique_id', count(*), count(*) FILTER (WHERE customer_unique_id IS NULL),
           count(*) FILTER (WHERE customer_unique_id = '') FROM customers
    UNION ALL SELECT 'sellers', 'seller_id', count(*), count(*) FILTER (WHERE seller_id IS NULL), count(*) FILTER (WHERE seller_id = '') FROM sellers
    UNION ALL SELECT 'products', 'product_id', count(*), count(*) FILTER (WHERE product_id IS NULL), count(*) FILTER (WHERE product_id = '') FROM products
    UNION ALL SELECT 'shop_orders', 'order_id', count(*), count(*) FILTER (WHERE order_id IS NULL), count(*) FILTER (WHERE order_id = '') FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL), count(*) FILTER (WHERE customer_id = '') FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_id', count(*), count(*) FILTER (WHERE order_id IS NULL), count(*) FILTER (WHERE order_id = '') FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', count(*), count(*) FILTER (WHERE product_id IS NULL), count(*) FILTER (WHERE product_id = '') FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', count(*), count(*) FILTER (WHERE seller_id IS NULL), count(*) FILTER (WHERE seller_id = '') FROM order_items
    UNION ALL SELECT 'order_payments', 'order_id', count(*), count(*) FILTER (WHERE order_id IS NULL), count(*) FILTER (WHERE order_id = '') FROM order_payments
    UNION ALL SELECT 'order_reviews', 'review_id', count(*), count(*) FILTER (WHERE review_id IS NULL), count(*) FILTER (WHERE review_id = '') FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'order_id', count(*), count(*) FILTER (WHERE order_id IS NULL), count(*) FILTER (WHERE order_id = '') FROM order_reviews
)
