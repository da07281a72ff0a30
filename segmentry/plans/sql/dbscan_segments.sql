-- Core points pass the smallest id they know on to their core neighbours until nothing changes.
WITH RECURSIVE near AS (
    SELECT id, other FROM point_pairs WHERE variant = 'plain' AND distance <= 0.15
), core AS (
    SELECT id FROM near GROUP BY id HAVING count(*) >= 22
), spread (id, smallest) USING KEY (id) AS (
    SELECT id, id FROM core
    UNION ALL
    SELECT known.id, min(news.smallest)
    FROM spread news
    JOIN near ON near.other = news.id
    JOIN recurring.spread known ON known.id = near.id
    WHERE news.smallest < known.smallest
    GROUP BY known.id
), numbered AS (
    SELECT id AS other, dense_rank() OVER (ORDER BY smallest)::INT - 1 AS segment FROM spread
)
SELECT id AS customer_unique_id, coalesce(min(segment), -1) AS segment,
       CASE WHEN count(*) >= 22 THEN 'core' WHEN count(segment) > 0 THEN 'border' ELSE 'noise' END AS role
FROM near
LEFT JOIN numbered USING (other)
GROUP BY id
