SELECT * EXCLUDE (ingested_at) REPLACE (coalesce(state, 'NA') AS state)
FROM bronze_customers
