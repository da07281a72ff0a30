-- Scored recency, frequency and monetary value next to the eight other features.
SELECT customer_unique_id, recency_score::DOUBLE AS recency, frequency_score::DOUBLE AS frequency,
       monetary_score::DOUBLE AS monetary_value, order_n_products, price, product_description_length, freight_value,
       review::DOUBLE AS review, credit_card, boleto, other_payment
FROM rfm_scores
JOIN products_per_order USING (customer_unique_id)
JOIN typical_product USING (customer_unique_id)
JOIN review_scores USING (customer_unique_id)
JOIN payment_shares USING (customer_unique_id)
