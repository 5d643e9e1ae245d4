SELECT * EXCLUDE (ingested_at) REPLACE (least(event_timestamp, TIMESTAMP '2025-12-31 23:59:59') AS event_timestamp),
    count(*) OVER (PARTITION BY event_id) AS deliveries
FROM bronze_events
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq) = 1
