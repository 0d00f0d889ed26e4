SELECT CAST(1 AS INTEGER) AS id,
       CAST(CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((20 * abs(s) + n) // (2 * n)) / 10 END AS DECIMAL(5, 2))
           AS average_shipping_days
FROM (
    SELECT count(*) AS n,
           sum(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE))) AS s
    FROM shop_orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
)
