-- One row per row of the raw layer, with its dataset and technical columns.
SELECT 'customers' AS dataset, customer_id AS key_value, ingest_seq, ingested_at FROM bronze_customers
UNION ALL SELECT 'products', product_id, ingest_seq, ingested_at FROM bronze_products
UNION ALL SELECT 'orders', order_id, ingest_seq, ingested_at FROM bronze_orders
UNION ALL SELECT 'payments', payment_id, ingest_seq, ingested_at FROM bronze_payments
UNION ALL SELECT 'events', event_id, ingest_seq, ingested_at FROM bronze_events
