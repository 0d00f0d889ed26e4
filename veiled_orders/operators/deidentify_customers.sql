SELECT sha256(coalesce(customer_id, '') || '$SALT') AS customer_id_hash,
       sha256(coalesce(customer_unique_id, '') || '$SALT') AS customer_unique_id_hash,
       customer_state,
       customer_city
FROM customers
