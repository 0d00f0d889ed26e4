SELECT c.customer_state, s.seller_state, count(*) AS items
FROM order_items i
JOIN shop_orders o ON coalesce(o.order_id, '') = coalesce(i.order_id, '')
LEFT JOIN customers c ON coalesce(c.customer_id, '') = coalesce(o.customer_id, '')
LEFT JOIN sellers s ON coalesce(s.seller_id, '') = coalesce(i.seller_id, '')
GROUP BY 1, 2
