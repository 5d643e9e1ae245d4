SELECT ingest_seq, event_id, order_id, customer_id,
    if(EXISTS (FROM bronze_orders o WHERE o.order_id = e.order_id), 'other_customer', 'unknown_order') AS reason
FROM bronze_events e
WHERE order_id IS NOT NULL
    AND NOT EXISTS (FROM bronze_orders o WHERE o.order_id = e.order_id
        AND o.customer_id IS NOT DISTINCT FROM e.customer_id)
