WITH gone AS (
    SELECT c.customer_unique_id AS person
    FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id
    WHERE c.customer_unique_id <> '' AND c.customer_id <> ''
    GROUP BY 1 HAVING max(o.order_purchase_timestamp) < DATE '$INACTIVE_SINCE'
), left_customers AS (
    SELECT * FROM customers WHERE customer_unique_id IS NULL OR customer_unique_id NOT IN (SELECT person FROM gone)
), left_orders AS (
    SELECT * FROM shop_orders o
    WHERE o.customer_id IS NULL OR o.customer_id = '' OR o.customer_id IN (SELECT customer_id FROM left_customers WHERE customer_id IS NOT NULL)
       OR o.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
), gone_orders AS (
    SELECT order_id FROM shop_orders WHERE order_id <> '' EXCEPT SELECT order_id FROM left_orders
)
SELECT 'customers' AS table_name, count(*) AS rows_before, count(*) - (SELECT count(*) FROM left_customers) AS rows_erased FROM customers
UNION ALL SELECT 'shop_orders', count(*), count(*) - (SELECT count(*) FROM left_orders) FROM shop_orders
UNION ALL SELECT 'order_items', count(*), count(*) FILTER (order_id IN (SELECT order_id FROM gone_orders)) FROM order_items
UNION ALL SELECT 'order_payments', count(*), count(*) FILTER (order_id IN (SELECT order_id FROM gone_orders)) FROM order_payments
UNION ALL SELECT 'order_reviews', count(*), count(*) FILTER (order_id IN (SELECT order_id FROM gone_orders)) FROM order_reviews
