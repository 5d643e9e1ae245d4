SELECT rule_id, dataset, rule, severity, status, total_rows, failed_rows, observed
FROM {{bronze_results}}
WHERE suite = 'standard' AND NOT skipped
