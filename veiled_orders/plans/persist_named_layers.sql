WITH counts AS (
    SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
    UNION ALL SELECT 'sellers', count(*) FROM sellers
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'product_category_translation', count(*) FROM product_category_translation
    UNION ALL SELECT 'orders', count(*) FROM shop_orders
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'order_payments', count(*) FROM order_payments
    UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
)
SELECT 'raw' AS layer, * FROM counts
UNION ALL SELECT 'raw', 'geolocation', count(*) FROM geolocation
UNION ALL SELECT 'anonymized', * FROM counts
UNION ALL SELECT 'anonymized', 'ecommerce_orders_summary', total_rows FROM $SQL(summary_row_count)
