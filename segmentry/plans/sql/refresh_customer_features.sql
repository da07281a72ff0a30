-- The features, with what each customer did in the last month.
WITH dated AS (
    SELECT customer_unique_id,
           order_purchase_timestamp > max(order_purchase_timestamp) OVER () - to_seconds(2629746) AS recent
    FROM merged_orders
), changes AS (
    SELECT customer_unique_id,
           CASE WHEN bool_and(recent) THEN 'new' WHEN bool_or(recent) THEN 'bought_again' ELSE 'idle' END AS change
    FROM dated
    GROUP BY ALL
)
SELECT *
FROM customer_features
JOIN changes USING (customer_unique_id)
