SELECT coalesce(dataset, 'ALL') AS dataset,
    coalesce(round_even(1e4 * sum(weight * (status = 'PASS')::INT) / sum(weight), 0) / 100, 0) AS score,
    count(*) AS checks,
    count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'FAIL') AS failed,
    count(*) FILTER (status = 'FAIL' AND severity = 'critical') AS critical_failures
FROM (SELECT *, CASE severity WHEN 'critical' THEN 5 WHEN 'error' THEN 3 ELSE 1 END AS weight FROM {{validate_layer}}) r
GROUP BY ROLLUP (r.dataset)
