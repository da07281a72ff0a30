-- Recency in months of 2629746 seconds, orders of the last twelve, and both forms of monetary value.
WITH aged AS (
    SELECT *, epoch(max(order_purchase_timestamp) OVER ()) - epoch(order_purchase_timestamp) AS age
    FROM merged_orders
)
SELECT customer_unique_id,
       coalesce(min(age), max(min(age)) OVER (), 0) / 2629746 AS recency,
       count(DISTINCT order_id) FILTER (age <= 12 * 2629746) AS frequency,
       coalesce(max(price), 0)::DOUBLE AS monetary_max,
       coalesce(sum((100 * price)::BIGINT) / (100 * count(DISTINCT order_id)), 0) AS monetary_mean
FROM aged
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
