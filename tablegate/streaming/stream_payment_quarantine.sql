SELECT ingest_seq, payment_id, coalesce(string_agg(rule, ',' ORDER BY rule) FILTER (broken), '') AS failed_rules,
    if(failed_rules = '', 'silver', 'quarantine') AS destination
FROM {{payment_checks}}
WHERE rule <> 'payment_id_unique'
GROUP BY row_no, ingest_seq, payment_id
