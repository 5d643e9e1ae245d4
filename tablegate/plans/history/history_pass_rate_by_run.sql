SELECT run_id, dataset, round(1e4 * count(*) FILTER (status = 'PASS') / count(*)) / 100 AS pass_rate
FROM {{append_run_history}}
GROUP BY run_id, dataset
ORDER BY run_id DESC, dataset
