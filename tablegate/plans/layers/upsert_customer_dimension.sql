SELECT * EXCLUDE (ingested_at, stored_seq) REPLACE (coalesce(state, 'NA') AS state),
    CASE WHEN stored_seq IS NULL THEN 'inserted' WHEN ingest_seq > stored_seq THEN 'updated' ELSE 'kept' END AS outcome
FROM (
    SELECT *, max(ingest_seq) FILTER (ingested_at < TIMESTAMP '2025-07-01') OVER (PARTITION BY customer_id)
        AS stored_seq
    FROM bronze_customers
    WHERE customer_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingest_seq DESC) = 1
