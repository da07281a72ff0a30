-- The complete feature rows, centred on the median and divided by the interquartile range.
WITH cells AS (
    UNPIVOT (FROM customer_features WHERE COLUMNS(*) IS NOT NULL) ON * EXCLUDE (customer_unique_id)
), quartiles AS (
    SELECT name, quantile_cont(value, [0.25, 0.5, 0.75]) AS q FROM cells GROUP BY ALL
), scaled AS (
    SELECT customer_unique_id, name, (value - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1) AS value
    FROM cells
    JOIN quartiles USING (name)
)
SELECT *
FROM scaled PIVOT (first(if(abs(value) < 1e-9, 0, value)) FOR name IN (
    recency, frequency, monetary_value, order_n_products, price, product_description_length,
    freight_value, review, credit_card, boleto, other_payment
))
