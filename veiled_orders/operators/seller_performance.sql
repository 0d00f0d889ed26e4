WITH i AS (
    SELECT sha256(coalesce(seller_id, '') || '$SALT') AS sh, sha256(coalesce(order_id, '') || '$SALT') AS oh, price
    FROM order_items
),
base AS (SELECT sh, count(*) AS items, count(DISTINCT oh) AS orders, sum(price) AS total_price FROM i GROUP BY sh),
seller_orders AS (SELECT DISTINCT sh, oh FROM i),
rv AS (
    SELECT sha256(coalesce(order_id, '') || '$SALT') AS oh, review_score FROM order_reviews WHERE review_score IS NOT NULL
),
scores AS (
    SELECT so.sh, count(*) AS n, sum(rv.review_score) AS s FROM seller_orders so JOIN rv ON rv.oh = so.oh GROUP BY so.sh
)
SELECT base.sh AS seller_id_hash,
       CAST(base.items AS BIGINT) AS items,
       CAST(base.orders AS BIGINT) AS orders,
       CAST(base.total_price AS DECIMAL(22, 2)) AS total_price,
       CAST(CASE WHEN scores.n IS NULL THEN NULL
                 ELSE sign(scores.s) * ((200 * abs(scores.s) + scores.n) // (2 * scores.n)) / 100 END
            AS DECIMAL(10, 2)) AS average_review_score
FROM base LEFT JOIN scores ON scores.sh = base.sh
