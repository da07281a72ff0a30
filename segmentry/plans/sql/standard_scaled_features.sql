-- The complete feature rows, in population standard deviations from the mean.
SELECT customer_unique_id,
       coalesce((COLUMNS(* EXCLUDE customer_unique_id) - avg(COLUMNS(* EXCLUDE customer_unique_id)) OVER ())
                / if(count(DISTINCT COLUMNS(* EXCLUDE customer_unique_id)) OVER () > 1,
                     stddev_pop(COLUMNS(* EXCLUDE customer_unique_id)) OVER (), NULL), 0)
FROM customer_features
WHERE COLUMNS(*) IS NOT NULL
