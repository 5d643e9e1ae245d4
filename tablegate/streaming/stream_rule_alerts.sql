SELECT dataset, rule, count(*) AS results_seen, arg_min(run_id, age) AS last_run_id,
    arg_min(status, age) AS last_status,
    max(checked_at) AS last_checked_at,
    coalesce(min(age) FILTER (status <> 'FAIL') - 1, count(*)) AS consecutive_failures,
    CASE WHEN consecutive_failures = 0 THEN 'none' WHEN arg_min(severity, age) = 'critical' THEN 'block'
        WHEN arg_min(severity, age) = 'error' THEN 'fix' ELSE 'watch' END AS next_action
FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, rule ORDER BY checked_at DESC, run_id DESC) AS age
    FROM {{stored_results}}
    WHERE checked_at IS NOT NULL
)
GROUP BY dataset, rule
