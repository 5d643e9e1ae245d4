WITH weeks AS (
    SELECT dataset, rule, date_trunc('week', run_time)::DATE AS week_start, count(*) AS checks,
        count(*) FILTER (status = 'FAIL') AS failures,
        avg(try_cast(observed_value AS DOUBLE)) FILTER (regexp_full_match(observed_value, '\d+(\.\d+)?'))
            AS mean_observed
    FROM {{stored_results}}
    WHERE run_time IS NOT NULL AND severity = 'warning'
    GROUP BY ALL
)
SELECT w.*, earlier.mean_observed AS previous_mean
FROM weeks w
LEFT JOIN weeks earlier ON earlier.dataset = w.dataset AND earlier.rule = w.rule
    AND earlier.week_start = w.week_start - 7
