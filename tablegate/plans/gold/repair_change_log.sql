WITH judged_orders AS (
    SELECT *, CASE WHEN ingest_seq > min(ingest_seq) OVER (PARTITION BY order_id) THEN 'drop_duplicate'
        WHEN NOT has_customer THEN 'drop_orphan' END AS dropped
    FROM {{order_versions}}
),
kept AS (FROM judged_orders WHERE dropped IS NULL),
judged_payments AS (
    SELECT *, EXISTS (FROM kept o WHERE o.order_id IS NOT DISTINCT FROM p.order_id) AS has_order FROM bronze_payments p
)
SELECT 'orders' AS dataset, ingest_seq, dropped AS repair_action, order_id AS key_value,
    NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM judged_orders WHERE dropped IS NOT NULL
UNION SELECT 'orders', ingest_seq, 'fill_channel', order_id, channel, 'unknown' FROM kept WHERE channel IS NULL
UNION SELECT 'orders', ingest_seq, 'reset_status', order_id, order_status, 'pending' FROM kept
    WHERE coalesce(order_status NOT IN ('completed', 'cancelled', 'returned', 'pending'), true)
UNION SELECT 'orders', ingest_seq, 'clip_quantity', order_id, quantity::VARCHAR, '1' FROM kept WHERE quantity < 1
UNION SELECT 'payments', ingest_seq, 'drop_orphan', payment_id, NULL, NULL FROM judged_payments WHERE NOT has_order
UNION SELECT 'payments', ingest_seq, 'reset_method', payment_id, payment_method, 'wallet' FROM judged_payments
    WHERE has_order AND coalesce(payment_method NOT IN ('pix', 'credit_card', 'boleto', 'wallet'), true)
