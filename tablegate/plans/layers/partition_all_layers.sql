WITH business_dates AS (
    SELECT 'orders' AS dataset, ingest_seq, order_date AS business_date FROM bronze_orders
    UNION SELECT 'payments', ingest_seq, payment_date FROM bronze_payments
    UNION SELECT 'events', ingest_seq, event_timestamp::DATE FROM bronze_events
),
dated AS MATERIALIZED (FROM {{row_fates}} LEFT JOIN business_dates USING (dataset, ingest_seq))
SELECT *, count(*) AS row_count
FROM (
    SELECT 'bronze' AS layer, dataset, ingested_at::DATE AS partition_date FROM dated
    UNION ALL SELECT 'silver', dataset, business_date FROM dated WHERE in_silver
    UNION ALL SELECT 'gold', dataset, business_date FROM dated WHERE in_gold
)
GROUP BY ALL
