-- The merged rows of all orders.
SELECT order_id, customer_unique_id, order_purchase_timestamp, order_item_id, product_id, price, freight_value,
       product_description_length, product_category_name_english, payment_sequential, payment_type, payment_value,
       review_id, review_score, review_creation_date, review_answer_timestamp
FROM merged_orders
WHERE order_id IS NOT NULL
