-- Once every input row has arrived, the stream holds exactly the batch result.
SELECT * FROM $SQL(deidentify_order_reviews) b
