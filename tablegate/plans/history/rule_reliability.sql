WITH episodes AS (
    SELECT dataset, rule, count(*) AS episodes, max(failed_runs) AS longest,
        avg((epoch_us(recovered_at) - epoch_us(started_at)) // 1000000) / 3600 AS hours
    FROM {{failure_incidents}}
    GROUP BY ALL
)
SELECT dataset, rule, count(*) AS checks, avg(fails::INT) AS failure_rate,
    count(*) FILTER (observed_value = 'exception') AS crashes, avg(duration_ms) AS mean_duration_ms,
    coalesce(episodes, 0) AS incidents, coalesce(longest, 0) AS longest_incident, hours AS mean_hours_to_recovery
FROM {{result_sequence}} LEFT JOIN episodes USING (dataset, rule)
GROUP BY ALL
