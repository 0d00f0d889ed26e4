SELECT g.* FROM $SQL(geo_analytics) g
WHERE EXISTS (
    SELECT 1 FROM role_grants r
    WHERE r.role_name = '$ROLE' AND (r.granted_value = '*' OR r.granted_value = g.customer_state)
)
