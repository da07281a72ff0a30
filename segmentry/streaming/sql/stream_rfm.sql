-- Recency, frequency and highest price over all dated orders.
WITH aged AS (
    SELECT *, epoch(max(order_purchase_timestamp) OVER ()) - epoch(order_purchase_timestamp) AS age
    FROM merged_orders
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase, count(DISTINCT order_id) AS n_orders,
       min(age) / 2629746 AS recency, count(DISTINCT order_id) FILTER (age <= 12 * 2629746) AS frequency,
       coalesce(max(price), 0)::DOUBLE AS monetary_max
FROM aged
WHERE customer_unique_id IS NOT NULL
GROUP BY ALL
