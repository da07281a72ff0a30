-- Each customer's distinct payments, summed by means of payment.
SELECT customer_unique_id, count(*) AS n_payments,
       coalesce(sum(payment_value) FILTER (payment_type = 'credit_card'), 0) AS paid_credit_card,
       coalesce(sum(payment_value) FILTER (payment_type = 'boleto'), 0) AS paid_boleto,
       coalesce(sum(payment_value), 0) - paid_credit_card - paid_boleto AS paid_other
FROM (SELECT DISTINCT * FROM order_payments)
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
