SELECT run_id, dataset,
    round_even(1e4 * sum(if(status = 'PASS', weight, 0)) / sum(weight), 0) / 100 AS score,
    round_even(1e4 * sum(if(status = 'PASS', own_weight, 0)) / sum(own_weight), 0) / 100 AS custom_score,
    count(*) AS checks, count(*) FILTER (status = 'PASS') AS passed, count(*) FILTER (status = 'FAIL') AS failed,
    count(*) FILTER (status = 'FAIL' AND severity = 'critical') AS critical_failures
FROM (SELECT *, CASE severity WHEN 'critical' THEN 10 WHEN 'error' THEN 2 ELSE 1 END AS own_weight
    FROM {{stored_results}})
GROUP BY run_id, dataset
