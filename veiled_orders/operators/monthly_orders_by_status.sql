SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, order_status,
       count(*) AS orders, count(DISTINCT order_id) AS distinct_orders
FROM shop_orders
GROUP BY 1, 2
