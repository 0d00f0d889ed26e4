WITH ids AS (
    SELECT 'customer_id' AS id_kind, coalesce(customer_id, '') AS v FROM customers
    UNION SELECT 'customer_id', coalesce(customer_id, '') FROM shop_orders
    UNION SELECT 'customer_unique_id', coalesce(customer_unique_id, '') FROM customers
    UNION SELECT 'order_id', coalesce(order_id, '') FROM shop_orders
    UNION SELECT 'order_id', coalesce(order_id, '') FROM order_items
    UNION SELECT 'order_id', coalesce(order_id, '') FROM order_payments
    UNION SELECT 'order_id', coalesce(order_id, '') FROM order_reviews
    UNION SELECT 'product_id', coalesce(product_id, '') FROM products
    UNION SELECT 'product_id', coalesce(product_id, '') FROM order_items
    UNION SELECT 'seller_id', coalesce(seller_id, '') FROM sellers
    UNION SELECT 'seller_id', coalesce(seller_id, '') FROM order_items
    UNION SELECT 'review_id', coalesce(review_id, '') FROM order_reviews
)
SELECT id_kind, sha256(v || '$SALT') AS old_hash, sha256(v || '$NEW_SALT') AS new_hash FROM ids
