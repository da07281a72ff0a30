-- Merged rows with a product per order, and the class of that ratio.
WITH baskets AS (
    SELECT customer_unique_id, count(product_id) / greatest(count(DISTINCT order_id), 1) AS order_n_products
    FROM merged_orders
    WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, len([edge FOR edge IN [0, 1, 3, 5, 10] IF order_n_products >= edge])::INT AS basket_bin
FROM baskets
