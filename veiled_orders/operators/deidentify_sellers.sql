SELECT sha256(coalesce(seller_id, '') || '$SALT') AS seller_id_hash, seller_state, seller_city
FROM sellers
