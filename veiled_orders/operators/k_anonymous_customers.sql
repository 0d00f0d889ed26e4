-- Each step regroups what the one before left.
WITH r AS (
    SELECT sha256(coalesce(customer_id, '') || '$SALT') AS customer_id_hash,
           sha256(coalesce(customer_unique_id, '') || '$SALT') AS customer_unique_id_hash, customer_state, customer_city
    FROM customers
), a AS (
    SELECT * REPLACE (CASE WHEN people >= $K THEN customer_city END AS customer_city)
    FROM (SELECT r.*, g.people FROM r JOIN (
        SELECT customer_state AS s, customer_city AS c, count(DISTINCT customer_unique_id_hash) AS people FROM r GROUP BY ALL
    ) g ON s IS NOT DISTINCT FROM customer_state AND c IS NOT DISTINCT FROM customer_city)
), b AS (
    SELECT a.* EXCLUDE (people) REPLACE (CASE WHEN a.customer_city IS NOT NULL OR g.people >= $K THEN customer_state END AS customer_state)
    FROM a JOIN (
        SELECT customer_state AS s, customer_city AS c, count(DISTINCT customer_unique_id_hash) AS people FROM a GROUP BY ALL
    ) g ON s IS NOT DISTINCT FROM customer_state AND c IS NOT DISTINCT FROM customer_city
)
SELECT * FROM b
WHERE customer_state IS NOT NULL OR customer_city IS NOT NULL
   OR (SELECT count(DISTINCT customer_unique_id_hash) FROM b WHERE customer_state IS NULL AND customer_city IS NULL) >= $K
