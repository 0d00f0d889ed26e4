-- Per order row: its keys, whole 24-hour delivery days and whether it came on time (NULL if unknown).
SELECT coalesce(order_id, '') AS order_key,
       coalesce(customer_id, '') AS customer_key,
       CAST(trunc((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS days,
       order_delivered_customer_date <= order_estimated_delivery_date AS punctual
FROM shop_orders
