SELECT ingest_seq, order_id, string_agg(rule, ',' ORDER BY rule) AS failed_rules, count(*)::INT AS failed_count,
    min(severity) AS worst_severity
FROM {{order_checks}}
WHERE broken AND severity <> 'warning'
GROUP BY row_no, ingest_seq, order_id
