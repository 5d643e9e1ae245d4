WITH needs (relationship, dataset, key_value, needed_at) AS (
    SELECT 'orders.customer_id', 'customers', customer_id, ingested_at FROM bronze_orders
    UNION ALL SELECT 'orders.product_id', 'products', product_id, ingested_at FROM bronze_orders
    UNION ALL SELECT 'payments.order_id', 'orders', order_id, ingested_at FROM bronze_payments
    UNION ALL SELECT 'events.customer_id', 'customers', customer_id, ingested_at FROM bronze_events
    UNION ALL SELECT 'events.order_id', 'orders', order_id, ingested_at FROM bronze_events
),
arrivals AS (SELECT dataset, key_value, min(ingested_at) AS parent_arrived_at FROM {{bronze_loads}} GROUP BY ALL)
SELECT relationship, key_value, count(*) AS waiting_rows, min(needed_at) AS first_needed_at, parent_arrived_at,
    if(parent_arrived_at IS NULL, 'absent', 'late') AS finding
FROM needs LEFT JOIN arrivals USING (dataset, key_value)
WHERE key_value IS NOT NULL AND coalesce(parent_arrived_at > needed_at, true)
GROUP BY relationship, key_value, parent_arrived_at
