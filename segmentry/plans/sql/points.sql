-- Every customer's coordinates in both variants of the feature space.
SELECT variant, customer_unique_id AS id,
       [recency, frequency, monetary_value, order_n_products, price, product_description_length,
        freight_value, review, credit_card, boleto, other_payment] AS vec
FROM (SELECT 'plain' AS variant, * FROM scaled_features UNION ALL SELECT 'weighted', * FROM weighted_features)
