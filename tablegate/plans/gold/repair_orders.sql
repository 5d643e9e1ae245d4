SELECT * EXCLUDE (ingested_at, is_first, has_customer) REPLACE (
    coalesce(channel, 'unknown') AS channel,
    if(quantity < 1, 1, quantity) AS quantity,
    if(order_status IN ('completed', 'cancelled', 'returned', 'pending'), order_status, 'pending') AS order_status)
FROM {{order_versions}}
WHERE is_first AND has_customer
