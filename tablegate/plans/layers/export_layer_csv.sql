SELECT customer_id, nullif(customer_segment, '') AS customer_segment, nullif(state, '') AS state,
    nullif(city, '') AS city,
    registration_date, marketing_opt_in, nullif(customer_status, '') AS customer_status, ingest_seq
FROM bronze_customers
