SELECT relation, CAST(child_rows AS BIGINT) AS child_rows, CAST(unmatched_rows AS BIGINT) AS unmatched_rows
FROM (
    SELECT 'shop_orders.customer_id>customers' AS relation, count(*) AS child_rows,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customers p WHERE coalesce(p.customer_id, '') = coalesce(c.customer_id, ''))) AS unmatched_rows
    FROM shop_orders c
    UNION ALL SELECT 'order_items.order_id>shop_orders', count(*),
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders p WHERE coalesce(p.order_id, '') = coalesce(c.order_id, '')))
    FROM order_items c
    UNION ALL SELECT 'order_items.product_id>products', count(*),
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products p WHERE coalesce(p.product_id, '') = coalesce(c.product_id, '')))
    FROM order_items c
    UNION ALL SELECT 'order_items.seller_id>sellers', count(*),
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sellers p WHERE coalesce(p.seller_id, '') = coalesce(c.seller_id, '')))
    FROM order_items c
    UNION ALL SELECT 'order_payments.order_id>shop_orders', count(*),
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders p WHERE coalesce(p.order_id, '') = coalesce(c.order_id, '')))
    FROM order_payments c
    UNION ALL SELECT 'order_reviews.order_id>shop_orders', count(*),
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders p WHERE coalesce(p.order_id, '') = coalesce(c.order_id, '')))
    FROM order_reviews c
    UNION ALL SELECT 'products.product_category_name>product_category_translation', count(*),
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product_category_translation p WHERE p.product_category_name = c.product_category_name))
    FROM products c
    UNION ALL SELECT 'customers.customer_zip_code_prefix>geolocation', count(*),
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM geolocation p WHERE p.geolocation_zip_code_prefix = c.customer_zip_code_prefix))
    FROM customers c
    UNION ALL SELECT 'sellers.seller_zip_code_prefix>geolocation', count(*),
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM geolocation p WHERE p.geolocation_zip_code_prefix = c.seller_zip_code_prefix))
    FROM sellers c
)
