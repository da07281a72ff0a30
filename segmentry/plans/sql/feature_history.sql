-- The features, and the highest price, over the merged rows up to each of six dates.
WITH dates AS (
    SELECT months,
           (SELECT max(order_purchase_timestamp) FROM merged_orders) - to_seconds((12 - months) * 2629746) AS ref_date
    FROM (VALUES (0), (1), (2), (3), (6), (12)) offsets (months)
), kept AS (
    SELECT *,
           epoch(max(order_purchase_timestamp) OVER (PARTITION BY months)) - epoch(order_purchase_timestamp) AS age,
           epoch(review_answer_timestamp) - epoch(review_creation_date) AS delay,
           coalesce(payment_type, '') AS kind,
           (100 * payment_value)::BIGINT AS paid
    FROM dates
    JOIN merged_orders ON order_purchase_timestamp <= ref_date
)
SELECT months, ref_date, customer_unique_id,
       min(age) / 2629746 AS recency,
       (count(DISTINCT order_id) FILTER (age <= 12 * 2629746))::DOUBLE AS frequency,
       coalesce(sum((100 * price)::BIGINT), 0) / (100 * count(DISTINCT order_id)) AS monetary_value,
       count(product_id) / count(DISTINCT order_id) AS order_n_products,
       coalesce(sum((100 * price)::BIGINT) / (100 * count(price)), 0) AS price,
       coalesce(sum(product_description_length) / count(product_description_length),
                favg(avg(product_description_length)) OVER (PARTITION BY months)) AS product_description_length,
       coalesce(sum((100 * freight_value)::BIGINT) / (100 * count(freight_value)), 0) AS freight_value,
       greatest(round_even(5 - sum(delay) / (86400 * count(delay)), 0), 1)
           + nullif(least(ceil(count(review_id) / count(DISTINCT order_id)), 5), 0)
           + round_even(coalesce(avg(review_score), favg(avg(review_score)) OVER (PARTITION BY months)), 0) AS review,
       coalesce(sum(paid) FILTER (kind = 'credit_card') / nullif(sum(paid), 0), 0) AS credit_card,
       coalesce(sum(paid) FILTER (kind = 'boleto') / nullif(sum(paid), 0), 0) AS boleto,
       coalesce(sum(paid) FILTER (kind NOT IN ('credit_card', 'boleto')) / nullif(sum(paid), 0), 0) AS other_payment,
       coalesce(max(price), 0)::DOUBLE AS top_price
FROM kept
WHERE customer_unique_id IS NOT NULL
GROUP BY months, ref_date, customer_unique_id
