-- Scores and classes over all dated purchases.
SELECT * EXCLUDE (months, ref_date)
FROM binned_history
WHERE months = 12
