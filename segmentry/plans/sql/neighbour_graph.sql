-- Half a unit of weight in both directions for each of a point's twenty choices.
WITH choices AS (
    SELECT customer_unique_id AS src, neighbour_id AS dst
    FROM nearest_neighbours
    WHERE neighbour_rank BETWEEN 2 AND 21
)
SELECT src, dst, count(*) / 2 AS weight
FROM (SELECT src, dst FROM choices UNION ALL SELECT dst, src FROM choices)
GROUP BY ALL
