-- The feature history, marking the customers of the first snapshot.
SELECT months, ref_date, customer_unique_id, min(months) OVER (PARTITION BY customer_unique_id) = 0 AS in_base,
       * EXCLUDE (months, ref_date, customer_unique_id, top_price)
FROM feature_history
