SELECT purchase_month,
       count(*) AS orders,
       count(days) AS delivered_orders,
       count(*) FILTER (WHERE punctual) AS on_time_orders,
       count(*) FILTER (WHERE NOT punctual) AS late_orders,
       CAST(CASE WHEN count(days) = 0 THEN NULL
                 ELSE sign(sum(days)) * ((200 * abs(sum(days)) + count(days)) // (2 * count(days))) / 100 END
            AS DECIMAL(10, 2)) AS average_delivery_days,
       CASE WHEN count(punctual) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE NOT punctual) AS DOUBLE) / count(punctual) END AS late_share
FROM (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
           CAST(trunc((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS days,
           order_delivered_customer_date <= order_estimated_delivery_date AS punctual
    FROM shop_orders
)
GROUP BY 1
