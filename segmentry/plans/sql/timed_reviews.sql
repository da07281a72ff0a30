-- The reviews with their two times, which must be written exactly as real times.
SELECT * REPLACE (if(strftime(try_cast(review_creation_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                     = review_creation_date, try_cast(review_creation_date AS TIMESTAMP), NULL) AS review_creation_date,
                  if(strftime(try_cast(review_answer_timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                     = review_answer_timestamp, try_cast(review_answer_timestamp AS TIMESTAMP), NULL) AS review_answer_timestamp)
FROM order_reviews
