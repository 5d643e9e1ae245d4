-- The business columns of the five datasets, with their types in Spark's words.
SELECT dataset, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS stored_type
FROM (
    SELECT 'customers' AS dataset, * FROM (DESCRIBE bronze_customers)
    UNION ALL SELECT 'products', * FROM (DESCRIBE bronze_products)
    UNION ALL SELECT 'orders', * FROM (DESCRIBE bronze_orders)
    UNION ALL SELECT 'payments', * FROM (DESCRIBE bronze_payments)
    UNION ALL SELECT 'events', * FROM (DESCRIBE bronze_events)
)
WHERE column_name NOT IN ('ingest_seq', 'ingested_at')
