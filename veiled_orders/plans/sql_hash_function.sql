SELECT sha256(coalesce(customer_id, '') || '$SALT') AS customer_id_hash, customer_state FROM customers
