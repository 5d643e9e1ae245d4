SELECT ingest_seq, event_id, seconds AS session_duration_seconds, seconds IS DISTINCT FROM raw_seconds AS clipped,
    event_timestamp + to_seconds(seconds) AS session_end,
    if(event_type IN ('purchase', 'checkout_started'), order_id, NULL) AS order_id
FROM (
    SELECT *, session_duration_seconds AS raw_seconds,
        CASE WHEN raw_seconds < 5 THEN 5 WHEN raw_seconds > 3600 THEN 3600 ELSE raw_seconds END AS seconds
    FROM bronze_events
)
