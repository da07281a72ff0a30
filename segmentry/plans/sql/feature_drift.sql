-- Each feature's statistics per snapshot, and its move in standard deviations of the first snapshot.
WITH described AS (
    SELECT months, feature, count(value) AS n_filled, avg(value::DECIMAL(38, 18)) AS mean_value,
           if(min(value) = max(value), 0, stddev_pop(value)) AS std_value,
           min(value) AS min_value, max(value) AS max_value
    FROM feature_history UNPIVOT INCLUDE NULLS (value FOR feature IN (
        recency, frequency, monetary_value, order_n_products, price, product_description_length,
        freight_value, review, credit_card, boleto, other_payment
    ))
    GROUP BY ALL
)
SELECT described.*, (described.mean_value - base.mean_value) / nullif(base.std_value, 0) AS shift
FROM described
LEFT JOIN (FROM described WHERE months = 0) base USING (feature)
