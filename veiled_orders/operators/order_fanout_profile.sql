WITH keys AS (SELECT DISTINCT coalesce(order_id, '') AS k FROM shop_orders),
it AS (SELECT coalesce(order_id, '') AS k, count(*) AS n FROM order_items GROUP BY 1),
pa AS (SELECT coalesce(order_id, '') AS k, count(*) AS n FROM order_payments GROUP BY 1),
re AS (SELECT coalesce(order_id, '') AS k, count(*) AS n FROM order_reviews GROUP BY 1),
prof AS (
    SELECT coalesce(it.n, 0) AS item_rows, coalesce(pa.n, 0) AS payment_rows, coalesce(re.n, 0) AS review_rows
    FROM keys LEFT JOIN it ON it.k = keys.k LEFT JOIN pa ON pa.k = keys.k LEFT JOIN re ON re.k = keys.k
)
SELECT item_rows, payment_rows, review_rows, count(*) AS orders,
       CAST(greatest(item_rows, 1) * greatest(payment_rows, 1) * greatest(review_rows, 1) AS BIGINT) AS summary_rows_per_order
FROM prof
GROUP BY 1, 2, 3
