-- The merged table after a trip through CSV, which cannot tell empty text from null.
SELECT nullif(COLUMNS(['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'order_id']), ''),
       order_purchase_timestamp, nullif(product_id, '') AS product_id, price, freight_value, product_description_length,
       nullif(product_category_name_english, '') AS product_category_name_english,
       nullif(payment_type, '') AS payment_type, payment_value, nullif(review_id, '') AS review_id, review_score,
       nullif(review_comment_message, '') AS review_comment_message, review_creation_date, review_answer_timestamp
FROM merged_orders
