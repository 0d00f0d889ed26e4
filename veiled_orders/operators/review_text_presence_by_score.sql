SELECT review_score,
       count(*) AS reviews,
       count(*) FILTER (WHERE coalesce(trim(review_comment_title, ' ') <> '', false)) AS with_title,
       count(*) FILTER (WHERE coalesce(trim(review_comment_message, ' ') <> '', false)) AS with_comment,
       CASE WHEN review_score IS NULL THEN NULL WHEN review_score <= 2 THEN 'negative'
            WHEN review_score = 3 THEN 'neutral' ELSE 'positive' END AS sentiment
FROM order_reviews
GROUP BY review_score
