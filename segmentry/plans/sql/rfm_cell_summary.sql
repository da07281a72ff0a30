-- Size and mean values of each combination of the three scores.
SELECT recency_score, frequency_score, monetary_score, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER () AS customer_share,
       avg(recency) AS mean_recency, avg(frequency) AS mean_frequency, avg(monetary_max) AS mean_monetary
FROM rfm_scores
JOIN rfm_values USING (customer_unique_id)
GROUP BY recency_score, frequency_score, monetary_score
