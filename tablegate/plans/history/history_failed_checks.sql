SELECT run_id, dataset, rule, severity, failed_rows, detail
FROM {{append_run_history}}
WHERE status = 'FAIL'
ORDER BY severity, dataset, rule
