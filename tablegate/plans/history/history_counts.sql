SELECT dataset, count(*) AS checks, count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'FAIL') AS failed
FROM {{append_run_history}}
GROUP BY dataset
ORDER BY dataset
