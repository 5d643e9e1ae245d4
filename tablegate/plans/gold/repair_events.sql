SELECT * EXCLUDE (ingested_at) REPLACE (least(event_timestamp, TIMESTAMP '2025-12-31 23:59:59') AS event_timestamp),
    order_id IS NOT NULL AND NOT EXISTS (FROM {{repair_orders}} o WHERE o.order_id = e.order_id) AS dangling_order
FROM bronze_events e
