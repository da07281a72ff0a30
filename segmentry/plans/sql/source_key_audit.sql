-- Repeated rows, references to nothing, and rows that nothing refers to.
WITH checked (table_name, rule, failed) AS (
    SELECT 'shop_customers', 'repeated_row', row_number() OVER (PARTITION BY t) > 1 FROM shop_customers t
    UNION ALL SELECT 'shop_orders', 'repeated_row', row_number() OVER (PARTITION BY t) > 1 FROM shop_orders t
    UNION ALL SELECT 'order_items', 'repeated_row', row_number() OVER (PARTITION BY t) > 1 FROM order_items t
    UNION ALL SELECT 'order_payments', 'repeated_row', row_number() OVER (PARTITION BY t) > 1 FROM order_payments t
    UNION ALL SELECT 'order_reviews', 'repeated_row', row_number() OVER (PARTITION BY t) > 1 FROM order_reviews t
    UNION ALL SELECT 'products', 'repeated_row', row_number() OVER (PARTITION BY t) > 1 FROM products t
    UNION ALL SELECT 'category_translation', 'repeated_row', row_number() OVER (PARTITION BY t) > 1 FROM category_translation t
    UNION ALL SELECT 'shop_orders', 'unknown_customer',
        customer_id NOT IN (SELECT customer_id FROM shop_customers) FROM shop_orders
    UNION ALL SELECT 'shop_customers', 'no_order',
        customer_id NOT IN (SELECT customer_id FROM shop_orders) FROM shop_customers
    UNION ALL SELECT 'order_items', 'unknown_order',
        order_id NOT IN (SELECT order_id FROM shop_orders) FROM order_items
    UNION ALL SELECT 'order_payments', 'unknown_order',
        order_id NOT IN (SELECT order_id FROM shop_orders) FROM order_payments
    UNION ALL SELECT 'order_reviews', 'unknown_order',
        order_id NOT IN (SELECT order_id FROM shop_orders) FROM order_reviews
    UNION ALL SELECT 'shop_orders', 'no_item',
        order_id NOT IN (SELECT order_id FROM order_items) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'no_payment',
        order_id NOT IN (SELECT order_id FROM order_payments) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'no_review',
        order_id NOT IN (SELECT order_id FROM order_reviews) FROM shop_orders
    UNION ALL SELECT 'order_items', 'unknown_product',
        product_id NOT IN (SELECT product_id FROM products) FROM order_items
    UNION ALL SELECT 'products', 'unknown_category',
        product_category_name NOT IN (SELECT product_category_name FROM category_translation) FROM products
)
SELECT table_name, rule, count(*) AS n_rows, count(*) FILTER (failed) AS n_failed
FROM checked
GROUP BY ALL
