-- With NULL keys labelled, every report of well-formed data is published.
SELECT 'geo_analytics' AS report, CAST(count(*) AS BIGINT) AS row_count, true AS published FROM $SQL(geo_analytics) g
UNION ALL SELECT 'product_reviews_analytics', count(*), true FROM $SQL(product_reviews_analytics) p
UNION ALL SELECT 'logistics_delivery_analytics', count(*), true FROM $SQL(logistics_delivery_analytics) l
UNION ALL SELECT 'payment_type_analytics', count(*), true FROM $SQL(payment_type_analytics) t
