SELECT DISTINCT src, predicate, dst FROM (
    SELECT 'Order/' || sha256(coalesce(order_id, '') || '$SALT') AS src, 'eco:placedBy' AS predicate,
           'Customer/' || sha256(coalesce(customer_id, '') || '$SALT') AS dst FROM shop_orders
    UNION ALL SELECT 'Order/' || sha256(coalesce(order_id, '') || '$SALT'), 'eco:contains',
           'OrderItem/' || sha256(coalesce(order_id, '') || '$SALT') || '/' || coalesce(CAST(order_item_id AS VARCHAR), '') FROM order_items
    UNION ALL SELECT 'OrderItem/' || sha256(coalesce(order_id, '') || '$SALT') || '/' || coalesce(CAST(order_item_id AS VARCHAR), ''),
           'eco:includes', 'Product/' || sha256(coalesce(product_id, '') || '$SALT') FROM order_items
    UNION ALL SELECT 'OrderItem/' || sha256(coalesce(order_id, '') || '$SALT') || '/' || coalesce(CAST(order_item_id AS VARCHAR), ''),
           'eco:soldBy', 'Seller/' || sha256(coalesce(seller_id, '') || '$SALT') FROM order_items
    UNION ALL SELECT 'Order/' || sha256(coalesce(order_id, '') || '$SALT'), 'eco:paidWith',
           'Payment/' || sha256(coalesce(order_id, '') || '$SALT') || '/' || coalesce(CAST(payment_sequential AS VARCHAR), '') FROM order_payments
    UNION ALL SELECT 'Order/' || sha256(coalesce(order_id, '') || '$SALT'), 'eco:hasReview',
           'Review/' || sha256(coalesce(review_id, '') || '$SALT') FROM order_reviews
    UNION ALL SELECT 'Product/' || sha256(coalesce(product_id, '') || '$SALT'), 'eco:belongsToCategory',
           'ProductCategory/' || product_category_name FROM products WHERE product_category_name IS NOT NULL
    UNION ALL SELECT 'Customer/' || sha256(coalesce(customer_id, '') || '$SALT'), 'eco:locatedIn',
           'Geolocation/' || sha256(CAST(customer_zip_code_prefix AS VARCHAR) || '$SALT') FROM customers
           WHERE customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geolocation)
    UNION ALL SELECT 'Seller/' || sha256(coalesce(seller_id, '') || '$SALT'), 'eco:operatesIn',
           'Geolocation/' || sha256(CAST(seller_zip_code_prefix AS VARCHAR) || '$SALT') FROM sellers
           WHERE seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geolocation)
)
