-- Persons by their number of orders, with the days between their first two purchases.
WITH persons AS (
    SELECT count(order_id) AS n_orders, min(epoch(order_purchase_timestamp), 2) AS earliest
    FROM shop_customers
    LEFT JOIN timed_orders USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT n_orders, count(*) AS n_persons, count(*) / sum(count(*)) OVER () AS person_share,
       avg(earliest[2] - earliest[1]) / 86400 AS mean_days_to_second
FROM persons
GROUP BY n_orders
