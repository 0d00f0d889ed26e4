-- With the default threshold k = 5.
SELECT customer_state, customer_city, count(DISTINCT coalesce(customer_unique_id, '')) AS people
FROM customers
GROUP BY 1, 2
HAVING count(DISTINCT coalesce(customer_unique_id, '')) < 5
