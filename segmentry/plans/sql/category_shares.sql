-- A customer's merged rows in each category, and their share of those with a product.
SELECT customer_unique_id, product_category_name_english AS category, count(*) AS n_rows,
       count(*) / sum(count(product_id)) OVER (PARTITION BY customer_unique_id) AS share
FROM merged_orders
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id, category
QUALIFY category IS NOT NULL
