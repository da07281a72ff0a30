-- How many of the times are missing, readable and unreadable.
WITH texts (column_name, text) AS (
    SELECT 'order_purchase_timestamp', order_purchase_timestamp FROM shop_orders
    UNION ALL SELECT 'review_creation_date', review_creation_date FROM order_reviews
    UNION ALL SELECT 'review_answer_timestamp', review_answer_timestamp FROM order_reviews
), times AS (
    SELECT *, if(strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                 = text, try_cast(text AS TIMESTAMP), NULL) AS parsed
    FROM texts
)
SELECT column_name, count(*) - count(text) AS n_null, count(parsed) AS n_parsed,
       count(text) - count(parsed) AS n_unreadable, min(parsed) AS earliest, max(parsed) AS latest
FROM times
GROUP BY ALL
