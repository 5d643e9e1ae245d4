SELECT ingest_date, rule, count(*) AS total_rows, count(*) FILTER (fails) AS failed_rows,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN rule = 'channel_completeness' AND round_even(1e6 * (total_rows - failed_rows) / total_rows, 0) >= 998000
        THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT ingested_at::DATE AS ingest_date, rule,
        if(rule = 'order_id_unique', count(*) OVER (PARTITION BY ingest_date, rule, order_id) > 1, broken) AS fails
    FROM {{order_checks}}
)
GROUP BY ingest_date, rule
