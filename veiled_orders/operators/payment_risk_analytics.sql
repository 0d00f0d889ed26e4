SELECT payment_type, count(*) AS transactions, count(*) FILTER (failed) AS failed_transactions,
       CAST(round(CAST(count(*) FILTER (failed) AS DECIMAL(18, 4)) * 100 / count(*), 1) AS DECIMAL(5, 1)) AS failed_percentage,
       CAST(sum(payment_value) FILTER (failed) AS DECIMAL(22, 2)) AS failed_value
FROM (
    SELECT p.*, EXISTS (
        SELECT 1 FROM shop_orders o
        WHERE coalesce(o.order_id, '') = coalesce(p.order_id, '') AND o.order_status IN ('canceled', 'unavailable')
    ) AS failed
    FROM order_payments p
)
GROUP BY payment_type
