-- The point of each curve that lies farthest below the line between its ends.
WITH sags AS (
    SELECT variant, position, k_distance AS radius,
           cume_dist() OVER (curve ORDER BY k_distance) AS core_share,
           max(k_distance) OVER curve - k_distance
               - (max(k_distance) OVER curve - min(k_distance) OVER curve) * position / max(position) OVER curve AS sag
    FROM k_distance_curve
    WINDOW curve AS (PARTITION BY variant)
)
SELECT * EXCLUDE (sag)
FROM sags
QUALIFY row_number() OVER (PARTITION BY variant ORDER BY sag DESC, position) = 1
