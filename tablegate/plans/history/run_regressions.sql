SELECT run_id, run_time,
    count(*) FILTER (fails AND NOT failed_before) AS new_failures,
    count(*) FILTER (fails AND NOT failed_before AND severity = 'critical') AS new_critical_failures,
    count(*) FILTER (fails AND failed_before) AS ongoing_failures,
    count(*) FILTER (failed_before AND NOT fails) AS recoveries
FROM {{result_sequence}}
GROUP BY run_id, run_time
