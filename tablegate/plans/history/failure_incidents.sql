SELECT dataset, rule, arg_min(run_id, place) AS first_run_id, min(run_time) AS started_at, count(*) AS failed_runs,
    max(failed_rows) AS peak_failed_rows, last(next_time ORDER BY place) AS recovered_at
FROM (
    SELECT *, count(*) FILTER (NOT failed_before) OVER (PARTITION BY dataset, rule ORDER BY place) AS incident
    FROM {{result_sequence}}
    WHERE fails
)
GROUP BY dataset, rule, incident
