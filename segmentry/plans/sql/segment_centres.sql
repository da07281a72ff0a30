-- Size and mean scaled features of every rule-based segment.
SELECT labeling, segment, count(*) AS n_customers, avg(COLUMNS(* EXCLUDE (customer_unique_id, labeling, segment)))
FROM rule_labels
JOIN scaled_features USING (customer_unique_id)
WHERE segment != -1
GROUP BY labeling, segment
