SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(rows - distinct_rows AS BIGINT) AS repeated_rows
FROM (
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows
UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers), (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers))
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'product_category_translation', (SELECT count(*) FROM product_category_translation),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM product_category_translation))
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments))
UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews))
UNION ALL SELECT 'geolocation', (SELECT count(*) FROM geolocation), (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation))
UNION ALL SELECT 'role_grants', (SELECT count(*) FROM role_grants), (SELECT count(*) FROM (SELECT DISTINCT * FROM role_grants))
)
