-- Mean price, description length and freight, and their classes.
WITH means AS (
    SELECT customer_unique_id,
           coalesce(sum((100 * price)::BIGINT) / (100 * count(price)), 0) AS price,
           coalesce(sum(product_description_length) / count(product_description_length),
                    favg(avg(product_description_length)) OVER ()) AS product_description_length,
           coalesce(sum((100 * freight_value)::BIGINT) / (100 * count(freight_value)), 0) AS freight_value
    FROM merged_orders
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT *,
       nullif(len([e FOR e IN [0, 50, 100, 500, 1000] IF price >= e]), 0)::INT AS price_bin,
       nullif(len([e FOR e IN [0, 100, 500, 1000, 2000] IF product_description_length >= e]), 0)::INT AS description_bin,
       nullif(len([e FOR e IN [0, 5, 10, 20, 50] IF freight_value >= e]), 0)::INT AS freight_bin
FROM means
