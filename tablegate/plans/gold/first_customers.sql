-- The first row in the log of each non-null customer id.
FROM bronze_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingest_seq) = 1
