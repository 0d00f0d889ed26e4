SELECT sha256(coalesce(review_id, '') || '$SALT') AS review_id_hash,
       sha256(coalesce(order_id, '') || '$SALT') AS order_id_hash,
       review_score,
       coalesce(trim(review_comment_title, ' ') <> '', false) AS has_review_title,
       coalesce(trim(review_comment_message, ' ') <> '', false) AS has_review_comment,
       CAST(date_trunc('month', review_creation_date) AS DATE) AS review_creation_month,
       review_answer_timestamp
FROM order_reviews
