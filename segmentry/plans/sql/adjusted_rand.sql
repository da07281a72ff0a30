-- Pairs of customers who share a label, counted from each customer's number of fellows.
WITH fellows AS (
    SELECT a.labeling AS labeling_a, b.labeling AS labeling_b,
           count(*) OVER (PARTITION BY a.labeling, b.labeling, a.segment) - 1 AS in_a,
           count(*) OVER (PARTITION BY a.labeling, b.labeling, b.segment) - 1 AS in_b,
           count(*) OVER (PARTITION BY a.labeling, b.labeling, a.segment, b.segment) - 1 AS in_both
    FROM rule_labels a
    JOIN rule_labels b ON a.customer_unique_id = b.customer_unique_id AND a.labeling < b.labeling
), pairs AS (
    SELECT labeling_a, labeling_b, count(*) AS n_points, (sum(in_a) // 2)::BIGINT AS pairs_a,
           (sum(in_b) // 2)::BIGINT AS pairs_b, (sum(in_both) // 2)::BIGINT AS pairs_both,
           pairs_a::DOUBLE * pairs_b / nullif(n_points * (n_points - 1) / 2, 0) AS expected
    FROM fellows
    GROUP BY labeling_a, labeling_b
)
SELECT * EXCLUDE (expected), coalesce((pairs_both - expected) / nullif((pairs_a + pairs_b) / 2 - expected, 0), 1) AS ari
FROM pairs
