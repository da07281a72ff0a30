-- Customers in twenty equally wide bins of each feature.
WITH ranges AS (
    SELECT name AS feature, min(value) AS low, max(value) - min(value) AS width, unnest(range(20))::INT AS bin
    FROM (UNPIVOT (FROM customer_features WHERE COLUMNS(*) IS NOT NULL) ON * EXCLUDE (customer_unique_id))
    GROUP BY name
), binned AS (
    SELECT customer_unique_id, name AS feature, least(floor(20 * value + 1e-9), 19) AS bin
    FROM (UNPIVOT (FROM scaled_features) ON * EXCLUDE (customer_unique_id))
)
SELECT feature, bin, low + width * bin / 20 AS lower_edge, low + width * (bin + 1) / 20 AS upper_edge,
       count(customer_unique_id) AS n_customers
FROM ranges
LEFT JOIN binned USING (feature, bin)
GROUP BY ALL
