-- Rows and amounts of each order in the source tables and in the merged table, by the shape of the order.
WITH merged AS (
    SELECT order_id, count(*) AS n_rows, sum(price) AS price, sum(payment_value) AS paid
    FROM merged_orders
    WHERE order_id IS NOT NULL
    GROUP BY ALL
), shaped AS (
    SELECT *,
           (SELECT count(*) FROM order_items s WHERE s.order_id = m.order_id) AS n_items,
           (SELECT count(*) FROM order_payments s WHERE s.order_id = m.order_id) AS n_payments,
           (SELECT count(*) FROM order_reviews s WHERE s.order_id = m.order_id) AS n_reviews,
           (SELECT sum(price) FROM order_items s WHERE s.order_id = m.order_id) AS source_price,
           (SELECT sum(payment_value) FROM order_payments s WHERE s.order_id = m.order_id) AS source_paid
    FROM merged m
)
SELECT n_items, n_payments, n_reviews, count(*) AS n_orders, sum(n_rows)::BIGINT AS merged_rows,
       coalesce(sum(source_price), 0) AS price_source, coalesce(sum(price), 0) AS price_merged,
       coalesce(sum(source_paid), 0) AS paid_source, coalesce(sum(paid), 0) AS paid_merged
FROM shaped
GROUP BY ALL
