-- The shares of credit card, bank slip and all other means in what a customer paid.
WITH paid AS (
    SELECT customer_unique_id, coalesce(payment_type, '') AS kind, (100 * payment_value)::BIGINT AS cents
    FROM merged_orders
    WHERE customer_unique_id IS NOT NULL
)
SELECT customer_unique_id,
       coalesce(sum(cents) FILTER (kind = 'credit_card') / nullif(sum(cents), 0), 0) AS credit_card,
       coalesce(sum(cents) FILTER (kind = 'boleto') / nullif(sum(cents), 0), 0) AS boleto,
       coalesce(sum(cents) FILTER (kind NOT IN ('credit_card', 'boleto')) / nullif(sum(cents), 0), 0) AS other_payment
FROM paid
GROUP BY ALL
