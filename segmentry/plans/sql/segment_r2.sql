-- Mean squared distances to the overall mean and to the own segment's mean.
WITH coordinates AS (
    SELECT variant, labeling, segment, id, unnest(vec) AS value, unnest(range(len(vec))) AS axis
    FROM points
    JOIN rule_labels ON id = customer_unique_id
    WHERE segment != -1
), offsets AS (
    SELECT *, value - avg(value) OVER (PARTITION BY variant, labeling, axis) AS overall,
           value - avg(value) OVER (PARTITION BY variant, labeling, axis, segment) AS own
    FROM coordinates
)
SELECT variant, labeling, count(DISTINCT id) AS n_points, sum(overall ** 2) / n_points AS total_inertia,
       sum(own ** 2) / n_points AS within_inertia, 1 - within_inertia / nullif(total_inertia, 0) AS r2
FROM offsets
GROUP BY variant, labeling
