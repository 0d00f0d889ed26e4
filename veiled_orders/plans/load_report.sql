-- The published geography report, its NULL state labelled.
SELECT CAST(coalesce(customer_state, '$NULL_LABEL') AS VARCHAR) AS customer_state, total_orders, average_payment
FROM $SQL(geo_analytics) g
