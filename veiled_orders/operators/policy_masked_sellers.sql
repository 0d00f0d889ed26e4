SELECT sha256(coalesce(seller_id, '') || '$SALT') AS seller_id_hash FROM sellers
