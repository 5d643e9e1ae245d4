SELECT run_time::DATE AS run_date, dataset, count(DISTINCT run_id) AS runs, count(*) AS checks,
    100 * count(*) FILTER (status = 'PASS') / count(*) AS pass_rate,
    count(*) FILTER (status = 'FAIL' AND severity = 'critical') AS critical_failures
FROM {{stored_results}}
WHERE run_time IS NOT NULL
GROUP BY run_date, dataset
