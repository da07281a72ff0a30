-- Each distinct review of a known order, with the days until it was answered.
SELECT DISTINCT order_id, review_id, customer_unique_id, review_score,
       (epoch(review_answer_timestamp) - epoch(review_creation_date)) / 86400 AS delay_days,
       (epoch(review_answer_timestamp) - epoch(order_purchase_timestamp)) / 86400 AS days_since_purchase
FROM timed_reviews
JOIN timed_orders USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
