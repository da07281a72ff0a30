-- The preferred means of payment and two scores of each customer with all features.
SELECT customer_unique_id,
       CASE WHEN credit_card = 0 AND boleto = 0 AND other_payment = 0 THEN -1
            WHEN credit_card >= greatest(boleto, other_payment) THEN 0
            WHEN boleto >= other_payment THEN 1
            ELSE 2 END AS payment_group,
       greatest(5 - floor(recency / 3), 1)::INT AS recency_score,
       least(frequency + 1, 5)::INT AS frequency_score
FROM customer_features
WHERE COLUMNS(*) IS NOT NULL
