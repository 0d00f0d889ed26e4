SELECT sha256(coalesce(order_id, '') || '$SALT') AS order_id_hash, order_item_id,
       sha256(coalesce(product_id, '') || '$SALT') AS product_id_hash,
       sha256(coalesce(seller_id, '') || '$SALT') AS seller_id_hash,
       shipping_limit_date
FROM order_items
