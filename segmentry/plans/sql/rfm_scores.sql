-- The three scores from 1 to 5, and their total.
WITH scores AS (
    SELECT customer_unique_id,
           if((SELECT count(order_purchase_timestamp) FROM merged_orders WHERE customer_unique_id IS NOT NULL) = 0,
              1, greatest(5 - floor(recency / 3), 1))::INT AS recency_score,
           least(frequency + 1, 5)::INT AS frequency_score,
           1 + len([edge FOR edge IN [50, 100, 500, 1000] IF monetary_max >= edge])::INT AS monetary_score
    FROM rfm_values
)
SELECT *, recency_score + frequency_score + monetary_score AS total_score
FROM scores
