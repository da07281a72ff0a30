-- Customers by their total score in the first snapshot and in each later one.
WITH totals AS (
    SELECT months, customer_unique_id, (recency + frequency + monetary_value)::INT AS score
    FROM binned_history
), moves AS (
    SELECT later.months, coalesce(base.score, 0) AS from_score, later.score AS to_score, count(*) AS n_customers
    FROM totals later
    LEFT JOIN (FROM totals WHERE months = 0) base USING (customer_unique_id)
    WHERE later.months > 0
    GROUP BY ALL
)
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY months, from_score) AS share
FROM moves
