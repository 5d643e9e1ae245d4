WITH cells AS MATERIALIZED {{gold_cells}}, suite_rules AS (FROM quality_rules WHERE suite = 'standard')
SELECT rule_id, dataset, rule, severity, status, total_rows, failed_rows
FROM {{rule_results}}
WHERE NOT skipped
