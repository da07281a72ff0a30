-- Scores for speed of answer, reviews per order and mark, and their sum.
WITH means AS (
    SELECT customer_unique_id,
           sum(epoch(review_answer_timestamp) - epoch(review_creation_date))
               / (86400 * count(review_answer_timestamp - review_creation_date)) AS mean_delay_days,
           nullif(count(review_id), 0) / count(DISTINCT order_id) AS per_order,
           avg(review_score) AS mark
    FROM merged_orders
    WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL
), scores AS (
    SELECT customer_unique_id, mean_delay_days,
           greatest(round_even(5 - mean_delay_days, 0), 1)::INT AS delay_score,
           if(per_order > 5, 5, ceil(per_order))::INT AS count_score,
           round_even(coalesce(mark, favg(mark) OVER ()), 0)::INT AS mark_score
    FROM means
)
SELECT *, delay_score + count_score + mark_score AS review
FROM scores
