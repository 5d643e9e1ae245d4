-- Every business value of the tables layer_<dataset>, which the enclosing query defines, as text. NaN is null.
SELECT dataset, ingest_seq::BIGINT AS ingest_seq, ingested_at::TIMESTAMP AS ingested_at, column_name, stored_type,
    dataset || '.' || column_name AS column_ref,
    CASE WHEN stored_type <> 'double' THEN cell WHEN cell = '-0.0' THEN '0.0' WHEN cell NOT LIKE '%nan' THEN cell
    END AS cell
FROM (
    SELECT 'customers' AS dataset, COLUMNS(*)::VARCHAR FROM layer_customers
    UNION ALL BY NAME SELECT 'products' AS dataset, COLUMNS(*)::VARCHAR FROM layer_products
    UNION ALL BY NAME SELECT 'orders' AS dataset, COLUMNS(*)::VARCHAR FROM layer_orders
    UNION ALL BY NAME SELECT 'payments' AS dataset, COLUMNS(*)::VARCHAR FROM layer_payments
    UNION ALL BY NAME SELECT 'events' AS dataset, COLUMNS(*)::VARCHAR FROM layer_events
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, ingest_seq, ingested_at))))
JOIN {{stored_columns}} USING (dataset, column_name)
