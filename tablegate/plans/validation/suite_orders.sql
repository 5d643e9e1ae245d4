WITH tallies (rule, severity, total, failed, figure, minimum) AS (
    SELECT rule, severity, count(broken), count(*) FILTER (broken),
        CASE rule WHEN 'order_id_unique' THEN count(DISTINCT [order_id]) FILTER (broken IS NOT NULL) END,
        CASE rule WHEN 'channel_completeness' THEN 0.998 END
    FROM {{order_rules}} LEFT JOIN {{order_checks}} USING (rule, severity)
    GROUP BY rule, severity
    UNION ALL
    SELECT 'row_count_expected', 'error', NULL, (count(*) NOT BETWEEN 28000 AND 32000)::INT, count(*), NULL
    FROM bronze_orders
)
FROM {{suite_verdicts}}
