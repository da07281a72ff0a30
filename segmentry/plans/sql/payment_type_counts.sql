-- Merged rows per payment type.
SELECT payment_type, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       rank() OVER (ORDER BY count(*) DESC)::INT AS type_rank
FROM merged_orders
WHERE payment_type IS NOT NULL
GROUP BY payment_type
