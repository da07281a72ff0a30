-- The complete rows of each snapshot, scaled by that snapshot's ranges.
SELECT months, ref_date, customer_unique_id, min(months) OVER (PARTITION BY customer_unique_id) = 0 AS in_base,
       coalesce((COLUMNS(* EXCLUDE (months, ref_date, customer_unique_id, top_price))
                 - min(COLUMNS(* EXCLUDE (months, ref_date, customer_unique_id, top_price))) OVER own)
                / nullif(max(COLUMNS(* EXCLUDE (months, ref_date, customer_unique_id, top_price))) OVER own
                         - min(COLUMNS(* EXCLUDE (months, ref_date, customer_unique_id, top_price))) OVER own, 0), 0)
FROM feature_history
WHERE COLUMNS(*) IS NOT NULL
WINDOW own AS (PARTITION BY months)
