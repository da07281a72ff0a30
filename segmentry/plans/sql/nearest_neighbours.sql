-- Each point itself, followed by its 21 nearest others.
SELECT id AS customer_unique_id,
       row_number() OVER (PARTITION BY id ORDER BY id != other, distance, other)::INT AS neighbour_rank,
       other AS neighbour_id, distance
FROM point_pairs
WHERE variant = 'plain'
QUALIFY neighbour_rank <= 22
