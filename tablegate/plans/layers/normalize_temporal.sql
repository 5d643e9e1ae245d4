SELECT ingest_seq, raw_value, moment AS order_date,
    CASE WHEN coalesce(text, '') = '' THEN 'missing' WHEN moment IS NULL THEN 'unreadable'
        WHEN moment > TIMESTAMP '2025-12-31 23:59:59' THEN 'future' ELSE 'ok' END AS verdict
FROM (
    SELECT ingest_seq, order_date AS raw_value, trim(order_date, ' ') AS text,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND text >= '0001'
            THEN try_cast(text AS TIMESTAMP) END AS moment
    FROM landing_orders
)
