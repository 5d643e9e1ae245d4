-- A gold row has changed if it is no longer a row of its raw table.
SELECT dataset, bronze_rows, duplicate_rows::BIGINT AS duplicate_rows,
    bronze_rows - duplicate_rows - gold_rows AS orphan_rows, gold_rows, changed_rows
FROM (
    SELECT 'customers', (SELECT count(*) FROM bronze_customers), 0, count(*),
        count(*) FILTER (ingest_seq IN (SELECT ingest_seq FROM bronze_customers WHERE state IS NULL))
    FROM {{repair_customers}}
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM bronze_products), 0, count(*), count(*) FILTER (price_filled)
    FROM {{repair_products}}
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM bronze_orders), (SELECT count(*) FROM {{order_versions}} WHERE NOT is_first),
        count(*), (SELECT count(*)
            FROM ({{repair_orders}} EXCEPT ALL SELECT * EXCLUDE (ingested_at) FROM bronze_orders))
    FROM {{repair_orders}}
    UNION ALL
    SELECT 'payments', (SELECT count(*) FROM bronze_payments), 0, count(*),
        (SELECT count(*) FROM ({{repair_payments}} EXCEPT ALL SELECT * EXCLUDE (ingested_at) FROM bronze_payments))
    FROM {{repair_payments}}
    UNION ALL
    SELECT 'events', count(*), 0, count(*),
        count(*) - count(*) FILTER (event_timestamp <= TIMESTAMP '2025-12-31 23:59:59')
    FROM bronze_events
) AS ledger (dataset, bronze_rows, duplicate_rows, gold_rows, changed_rows)
