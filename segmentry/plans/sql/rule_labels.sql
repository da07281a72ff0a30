-- One row for each customer and rule.
UNPIVOT (FROM rule_segments) ON * EXCLUDE (customer_unique_id) INTO NAME labeling VALUE segment
