SELECT 'customers' AS table_name, CAST(sum(copies) AS BIGINT) AS input_rows, count(*) FILTER (keyed AND rivals = 1) AS kept_rows,
       CAST(coalesce(sum(copies - 1) FILTER (keyed), 0) AS BIGINT) AS repeated_rows, CAST(0 AS BIGINT) AS superseded_rows,
       CAST(coalesce(sum(CASE WHEN NOT keyed THEN copies WHEN rivals > 1 THEN 1 END), 0) AS BIGINT) AS quarantined_rows
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS rivals
      FROM (SELECT *, count(*) AS copies, coalesce(CAST(customer_id AS VARCHAR), '') <> '' AS keyed FROM customers GROUP BY ALL))
UNION ALL
SELECT 'sellers' AS table_name, CAST(sum(copies) AS BIGINT) AS input_rows, count(*) FILTER (keyed AND rivals = 1) AS kept_rows,
       CAST(coalesce(sum(copies - 1) FILTER (keyed), 0) AS BIGINT) AS repeated_rows, CAST(0 AS BIGINT) AS superseded_rows,
       CAST(coalesce(sum(CASE WHEN NOT keyed THEN copies WHEN rivals > 1 THEN 1 END), 0) AS BIGINT) AS quarantined_rows
FROM (SELECT *, count(*) OVER (PARTITION BY seller_id) AS rivals
      FROM (SELECT *, count(*) AS copies, coalesce(CAST(seller_id AS VARCHAR), '') <> '' AS keyed FROM sellers GROUP BY ALL))
UNION ALL
SELECT 'products' AS table_name, CAST(sum(copies) AS BIGINT) AS input_rows, count(*) FILTER (keyed AND rivals = 1) AS kept_rows,
       CAST(coalesce(sum(copies - 1) FILTER (keyed), 0) AS BIGINT) AS repeated_rows, CAST(0 AS BIGINT) AS superseded_rows,
       CAST(coalesce(sum(CASE WHEN NOT keyed THEN copies WHEN rivals > 1 THEN 1 END), 0) AS BIGINT) AS quarantined_rows
FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS rivals
      FROM (SELECT *, count(*) AS copies, coalesce(CAST(product_id AS VARCHAR), '') <> '' AS keyed FROM products GROUP BY ALL))
UNION ALL
SELECT 'product_category_translation' AS table_name, CAST(sum(copies) AS BIGINT) AS input_rows, count(*) FILTER (keyed AND rivals = 1) AS kept_rows,
       CAST(coalesce(sum(copies - 1) FILTER (keyed), 0) AS BIGINT) AS repeated_rows, CAST(0 AS BIGINT) AS superseded_rows,
       CAST(coalesce(sum(CASE WHEN NOT keyed THEN copies WHEN rivals > 1 THEN 1 END), 0) AS BIGINT) AS quarantined_rows
FROM (SELECT *, count(*) OVER (PARTITION BY product_category_name) AS rivals
      FROM (SELECT *, count(*) AS copies, coalesce(CAST(product_category_name AS VARCHAR), '') <> '' AS keyed FROM product_category_translation GROUP BY ALL))
UNION ALL
SELECT 'order_items' AS table_name, CAST(sum(copies) AS BIGINT) AS input_rows, count(*) FILTER (keyed AND rivals = 1) AS kept_rows,
       CAST(coalesce(sum(copies - 1) FILTER (keyed), 0) AS BIGINT) AS repeated_rows, CAST(0 AS BIGINT) AS superseded_rows,
       CAST(coalesce(sum(CASE WHEN NOT keyed THEN copies WHEN rivals > 1 THEN 1 END), 0) AS BIGINT) AS quarantined_rows
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) AS rivals
      FROM (SELECT *, count(*) AS copies, coalesce(CAST(order_id AS VARCHAR), '') <> '' AND coalesce(CAST(order_item_id AS VARCHAR), '') <> '' AS keyed FROM order_items GROUP BY ALL))
UNION ALL
SELECT 'order_payments' AS table_name, CAST(sum(copies) AS BIGINT) AS input_rows, count(*) FILTER (keyed AND rivals = 1) AS kept_rows,
       CAST(coalesce(sum(copies - 1) FILTER (keyed), 0) AS BIGINT) AS repeated_rows, CAST(0 AS BIGINT) AS superseded_rows,
       CAST(coalesce(sum(CASE WHEN NOT keyed THEN copies WHEN rivals > 1 THEN 1 END), 0) AS BIGINT) AS quarantined_rows
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, payment_sequential) AS rivals
      FROM (SELECT *, count(*) AS copies, coalesce(CAST(order_id AS VARCHAR), '') <> '' AND coalesce(CAST(payment_sequential AS VARCHAR), '') <> '' AS keyed FROM order_payments GROUP BY ALL))
UNION ALL
SELECT 'order_reviews' AS table_name, CAST(sum(copies) AS BIGINT) AS input_rows, count(*) FILTER (keyed AND rivals = 1) AS kept_rows,
       CAST(coalesce(sum(copies - 1) FILTER (keyed), 0) AS BIGINT) AS repeated_rows, CAST(0 AS BIGINT) AS superseded_rows,
       CAST(coalesce(sum(CASE WHEN NOT keyed THEN copies WHEN rivals > 1 THEN 1 END), 0) AS BIGINT) AS quarantined_rows
FROM (SELECT *, count(*) OVER (PARTITION BY review_id, order_id) AS rivals
      FROM (SELECT *, count(*) AS copies, coalesce(CAST(review_id AS VARCHAR), '') <> '' AND coalesce(CAST(order_id AS VARCHAR), '') <> '' AS keyed FROM order_reviews GROUP BY ALL))
UNION ALL
SELECT 'shop_orders', CAST(sum(copies) AS BIGINT), count(*) FILTER (keyed AND place = 1 AND latest = 1),
       CAST(coalesce(sum(copies - 1) FILTER (keyed), 0) AS BIGINT), count(*) FILTER (keyed AND place > 1 AND latest = 1),
       CAST(coalesce(sum(CASE WHEN NOT keyed THEN copies WHEN latest > 1 THEN 1 END), 0) AS BIGINT)
FROM (SELECT *, count(*) FILTER (place = 1) OVER (PARTITION BY order_id) AS latest
      FROM (SELECT *, rank() OVER (PARTITION BY order_id ORDER BY order_delivered_customer_date DESC NULLS LAST,
                                   order_delivered_carrier_date DESC NULLS LAST, order_approved_at DESC NULLS LAST) AS place
            FROM (SELECT *, count(*) AS copies, coalesce(order_id, '') <> '' AS keyed FROM shop_orders GROUP BY ALL)))
