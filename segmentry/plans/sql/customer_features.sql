-- The features over all dated purchases.
SELECT * EXCLUDE (months, ref_date, top_price)
FROM feature_history
WHERE months = 12
