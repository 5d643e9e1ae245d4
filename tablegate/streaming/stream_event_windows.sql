SELECT time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS window_start, count(*) AS event_rows,
    count(*) - count(*) FILTER (customer_id IN (SELECT customer_id FROM bronze_customers)) AS orphan_rows,
    count(*) - count(*) FILTER (
        event_type IN ('page_view', 'search', 'add_to_cart', 'checkout_started', 'purchase', 'support_contact')
    ) AS bad_type_rows,
    count(*) - count(*) FILTER (session_duration_seconds >= 1) AS bad_duration_rows,
    count(*) FILTER (ingested_at > event_timestamp + INTERVAL 25 MINUTE) AS late_rows
FROM bronze_events
WHERE event_timestamp <= TIMESTAMP '2025-12-31 23:59:59'
GROUP BY window_start
