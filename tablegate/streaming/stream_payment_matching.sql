SELECT p.ingest_seq, payment_id, p.order_id, min(o.ingested_at) AS order_arrived_at,
    CASE WHEN order_arrived_at IS NULL THEN 'orphan' WHEN order_arrived_at <= p.ingested_at THEN 'matched'
        ELSE 'order_late' END AS verdict
FROM (SELECT DISTINCT ingest_seq, payment_id, order_id, ingested_at FROM bronze_payments) p
LEFT JOIN (SELECT DISTINCT order_id, ingested_at FROM bronze_orders) o
    ON o.order_id = p.order_id AND o.ingested_at <= p.ingested_at + INTERVAL 24 HOUR
GROUP BY p.ingest_seq, payment_id, p.order_id, p.ingested_at
