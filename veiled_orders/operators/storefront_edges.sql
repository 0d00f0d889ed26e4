SELECT DISTINCT src, predicate, dst FROM (
    SELECT 'Customer/' || sha256(coalesce(customer_id, '') || '$SALT') AS src, 'shop:buys' AS predicate,
           'Order/' || sha256(coalesce(order_id, '') || '$SALT') AS dst FROM shop_orders
    UNION ALL SELECT 'Order/' || sha256(coalesce(order_id, '') || '$SALT'), 'shop:contains',
           'Product/' || sha256(coalesce(product_id, '') || '$SALT') FROM order_items
    UNION ALL SELECT 'Customer/' || sha256(coalesce(o.customer_id, '') || '$SALT'), 'shop:reviews',
           'Review/' || sha256(coalesce(r.review_id, '') || '$SALT')
    FROM shop_orders o JOIN order_reviews r ON coalesce(r.order_id, '') = coalesce(o.order_id, '')
)
