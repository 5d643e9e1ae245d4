SELECT run_id, count(*) AS checks, count(*) FILTER (status = 'FAIL') AS failures,
    count(*) FILTER (status = 'FAIL' AND severity = 'critical') AS critical_failures,
    critical_failures = 0 AS gate_passed,
    round_even(1e4 * sum(if(status = 'PASS', weight, 0)) / sum(weight), 0) / 100 AS global_score,
    (SELECT avg(score) FROM {{score_history}} s WHERE s.run_id = r.run_id) AS mean_dataset_score
FROM {{stored_results}} r
GROUP BY run_id
