WITH joined AS (
    SELECT p.product_category_name, d.days, d.punctual
    FROM order_items i
    JOIN $SQL(delivery_measures) d ON d.order_key = coalesce(i.order_id, '')
    LEFT JOIN products p ON coalesce(p.product_id, '') = coalesce(i.product_id, '')
)
SELECT product_category_name,
       count(*) AS items,
       CAST(CASE WHEN count(days) = 0 THEN NULL
                 ELSE sign(sum(days)) * ((200 * abs(sum(days)) + count(days)) // (2 * count(days))) / 100 END
            AS DECIMAL(10, 2)) AS average_delivery_days,
       CASE WHEN count(punctual) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE NOT punctual) AS DOUBLE) / count(punctual) END AS late_share
FROM joined
GROUP BY 1
