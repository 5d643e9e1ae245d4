WITH failures AS (
    SELECT dataset,
        count(*) FILTER (severity = 'critical') AS critical_failures,
        count(*) FILTER (severity <> 'critical') AS other_failures,
        coalesce(string_agg(rule, ',' ORDER BY rule) FILTER (severity = 'critical'), '') AS blocking_rules
    FROM unnest(['customers', 'products', 'orders', 'payments', 'events']) AS names (dataset)
    LEFT JOIN (FROM {{validate_layer}} WHERE status = 'FAIL') USING (dataset)
    GROUP BY dataset
)
SELECT *, critical_failures = 0 AS published,
    (SELECT count(*) FROM {{bronze_loads}} l WHERE l.dataset = f.dataset AND f.critical_failures = 0) AS published_rows,
    max(critical_failures) OVER () = 0 AS run_passed
FROM failures f
