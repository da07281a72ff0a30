-- All ordered pairs of points of a variant, each point paired with itself too.
SELECT variant, a.id, b.id AS other, list_distance(a.vec, b.vec) AS length, round(length, 9) AS distance
FROM points a
JOIN points b USING (variant)
