-- The feature history with scores and classes in place of raw values.
SELECT * EXCLUDE (top_price) REPLACE (
    greatest(5 - floor(recency / 3), 1) AS recency,
    least(frequency + 1, 5) AS frequency,
    1 + len([e FOR e IN [50, 100, 500, 1000] IF monetary_value >= e])::DOUBLE AS monetary_value,
    len([e FOR e IN [0, 1, 3, 5, 10] IF order_n_products >= e])::DOUBLE AS order_n_products,
    nullif(len([e FOR e IN [0, 50, 100, 500, 1000] IF price >= e]), 0)::DOUBLE AS price,
    nullif(len([e FOR e IN [0, 100, 500, 1000, 2000] IF product_description_length >= e]), 0)::DOUBLE
        AS product_description_length,
    nullif(len([e FOR e IN [0, 5, 10, 20, 50] IF freight_value >= e]), 0)::DOUBLE AS freight_value
)
FROM feature_history
