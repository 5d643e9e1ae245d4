WITH texts AS (
    SELECT row_no, ingest_seq, column_name, column_ref, data_type,
        nullif(trim(if(accepted_values IS NULL, raw, lower(raw)), ' '), '') AS text
    FROM (SELECT * EXCLUDE (ingested_at), row_number() OVER () AS row_no FROM landing_orders)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_no, ingest_seq))))
    JOIN (FROM contract_columns WHERE dataset = 'orders') USING (column_name)
),
cells AS MATERIALIZED (
    SELECT *, length(rtrim(split_part(text, '.', 2), '0')) AS places,
        CASE WHEN data_type = 'string' THEN text
            WHEN data_type = 'date' THEN (SELECT max(order_date)::DATE::VARCHAR FROM {{normalize_temporal}} t
                WHERE t.ingest_seq = texts.ingest_seq)
            WHEN NOT regexp_full_match(text, '-?\d+(\.\d+)?') THEN NULL
            WHEN data_type = 'int64' AND places = 0 THEN try_cast(split_part(text, '.', 1) AS BIGINT)::VARCHAR
            WHEN data_type = 'int32' AND places = 0 THEN try_cast(split_part(text, '.', 1) AS INT)::VARCHAR
            WHEN data_type = 'decimal(18,2)' AND places <= 2 THEN try_cast(text AS DECIMAL(18, 2))::VARCHAR
            WHEN data_type = 'decimal(8,6)' AND places <= 6 THEN try_cast(text AS DECIMAL(8, 6))::VARCHAR
        END AS cell
    FROM texts
),
judged AS (
    SELECT ingest_seq, map(list(column_name), list(cell)) AS typed,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (
            wrongly_missing OR unaccepted OR out_of_bounds OR (text IS NOT NULL AND cell IS NULL)), '')
                AS failed_columns
    FROM {{value_faults}}
    GROUP BY row_no, ingest_seq
)
SELECT ingest_seq, typed['order_id']::BIGINT AS order_id, typed['order_date']::DATE AS order_date,
    typed['customer_id']::BIGINT AS customer_id, typed['product_id']::BIGINT AS product_id, typed['channel'] AS channel,
    typed['quantity']::INT AS quantity, typed['unit_price_at_order']::DECIMAL(18, 2) AS unit_price_at_order,
    typed['discount_rate']::DECIMAL(8, 6) AS discount_rate, typed['shipping_amount']::DECIMAL(18, 2) AS shipping_amount,
    typed['order_amount']::DECIMAL(18, 2) AS order_amount, typed['order_status'] AS order_status,
    typed['delivery_days']::INT AS delivery_days, failed_columns, failed_columns = '' AS accepted
FROM judged
