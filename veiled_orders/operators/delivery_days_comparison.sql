SELECT order_id_hash, elapsed_days, calendar_days, elapsed_days <> calendar_days AS differs
FROM (
    SELECT sha256(coalesce(order_id, '') || '$SALT') AS order_id_hash,
           CAST(trunc((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS INTEGER)
               AS elapsed_days,
           CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER)
               AS calendar_days
    FROM shop_orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
)
