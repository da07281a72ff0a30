-- The points within 0.15 of each point.
SELECT id AS customer_unique_id, count(*) AS n_within, count(*) >= 22 AS is_core
FROM point_pairs
WHERE variant = 'plain' AND distance <= 0.15
GROUP BY ALL
