SELECT sentiment, count(*) AS reviews, count(seconds) AS answered,
       avg(seconds) / 3600.0 AS average_response_hours
FROM (
    SELECT CASE WHEN review_score IS NULL THEN NULL WHEN review_score <= 2 THEN 'negative'
                WHEN review_score = 3 THEN 'neutral' ELSE 'positive' END AS sentiment,
           CAST((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 1000000 AS DOUBLE) AS seconds
    FROM order_reviews
)
GROUP BY 1
