-- Each standard result once, with its weight, its own UTC time and that of its run.
SELECT *, min(checked_at) OVER (PARTITION BY run_id) AS run_time
FROM (
    SELECT DISTINCT *, CASE severity WHEN 'critical' THEN 5 WHEN 'error' THEN 3 ELSE 1 END AS weight,
        CASE WHEN regexp_full_match(executed_at,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?[+-](0\d|1[0-7]):[0-5]\d')
        THEN try_cast(executed_at[:-7] AS TIMESTAMP)
            - if(executed_at[-6] = '-', -1, 1) * try_cast(executed_at[-5:] || ':00' AS INTERVAL) END AS checked_at
    FROM quality_runs
)
