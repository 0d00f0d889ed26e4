SELECT sha256(coalesce(order_id, '') || '$SALT') AS order_id_hash,
       sha256(coalesce(customer_id, '') || '$SALT') AS customer_id_hash,
       order_status,
       CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
       CAST(date_trunc('month', order_approved_at) AS DATE) AS approved_month,
       CAST(date_trunc('month', order_delivered_customer_date) AS DATE) AS delivered_month,
       order_delivered_carrier_date, order_estimated_delivery_date
FROM shop_orders
