WITH checks AS MATERIALIZED (FROM {{order_checks}} WHERE order_date IS NOT NULL),
results AS (
    SELECT order_date, CASE severity WHEN 'critical' THEN 5 WHEN 'error' THEN 3 ELSE 1 END AS weight,
        if(weight = 1, round_even(1e6 * count(*) FILTER (NOT broken) / count(*), 0) >= 998000, NOT bool_or(broken))
            AS passed
    FROM checks
    GROUP BY order_date, rule, severity
),
days AS (
    SELECT order_date, count(DISTINCT row_no) AS total_rows,
        count(DISTINCT row_no) FILTER (broken AND severity <> 'warning') AS bad_rows
    FROM checks
    GROUP BY order_date
)
SELECT order_date, total_rows, bad_rows, count(*) FILTER (NOT passed) AS failed_checks,
    count(*) FILTER (NOT passed AND weight = 5) AS critical_failures,
    round(100 * sum(weight * passed::INT) / 35, 2) AS score
FROM days JOIN results USING (order_date)
GROUP BY ALL
