-- Customer rows whose prefix, state and city some geolocation row repeats.
WITH confirmed AS (
    SELECT customer_state,
           count(geolocation_zip_code_prefix) > 0 AS zip,
           bool_or(geolocation_state = customer_state) AS state,
           bool_or(lower(trim(geolocation_city, ' ')) = lower(trim(customer_city, ' '))) AS city
    FROM shop_customers
    LEFT JOIN geolocation ON geolocation_zip_code_prefix = customer_zip_code_prefix
    GROUP BY customer_id, customer_state
)
SELECT customer_state, count(*) AS n_rows, count(*) FILTER (zip) AS n_zip_found,
       count(*) FILTER (state) AS n_state_agrees, count(*) FILTER (city) AS n_city_agrees
FROM confirmed
GROUP BY ALL
