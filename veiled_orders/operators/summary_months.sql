WITH items AS (
    SELECT coalesce(order_id, '') AS o, coalesce(product_id, '') AS p, coalesce(seller_id, '') AS s FROM order_items
),
months AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
           coalesce(order_id, '') AS o, coalesce(customer_id, '') AS c
    FROM shop_orders
)
SELECT purchase_month
FROM months
LEFT JOIN customers ON coalesce(customers.customer_id, '') = c
LEFT JOIN items USING (o)
LEFT JOIN products ON coalesce(products.product_id, '') = p
LEFT JOIN product_category_translation USING (product_category_name)
LEFT JOIN sellers ON coalesce(sellers.seller_id, '') = s
LEFT JOIN order_payments ON coalesce(order_payments.order_id, '') = o
LEFT JOIN order_reviews ON coalesce(order_reviews.order_id, '') = o
