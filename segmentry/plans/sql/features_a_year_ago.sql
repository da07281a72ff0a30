-- The features twelve months before the latest purchase, with the highest price as monetary value.
SELECT * EXCLUDE (months, ref_date, top_price) REPLACE (top_price AS monetary_value)
FROM feature_history
WHERE months = 0
