-- Presence: only U+0020 spaces are trimmed, so a tab or a no-break space counts as text.
SELECT sha256(coalesce(review_id, '') || '$SALT') AS review_id_hash,
       sha256(coalesce(order_id, '') || '$SALT') AS order_id_hash,
       review_score,
       coalesce(trim(review_comment_title, ' ') <> '', false) AS has_review_title,
       coalesce(trim(review_comment_message, ' ') <> '', false) AS has_review_comment,
       CASE WHEN review_score IS NULL THEN NULL WHEN review_score <= 2 THEN 'negative'
            WHEN review_score = 3 THEN 'neutral' ELSE 'positive' END AS review_sentiment_category,
       CAST(date_trunc('month', review_creation_date) AS DATE) AS review_creation_month,
       CAST(date_trunc('month', review_answer_timestamp) AS DATE) AS review_answer_month
FROM order_reviews
