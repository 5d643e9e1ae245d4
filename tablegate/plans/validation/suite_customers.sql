WITH marked AS (SELECT *, count(*) OVER (PARTITION BY customer_id) > 1 AS repeated FROM bronze_customers),
tallies (rule, severity, total, failed, figure, minimum) AS (
    SELECT 'schema_columns_and_types', 'critical', NULL, count(*), NULL, NULL
    FROM (FROM {{stored_columns}} WHERE dataset = 'customers')
    FULL JOIN (VALUES ('customer_id', 'bigint'), ('customer_segment', 'string'), ('state', 'string'),
        ('city', 'string'),
        ('registration_date', 'date'), ('marketing_opt_in', 'boolean'), ('customer_status', 'string')
    ) AS wanted (column_name, wanted_type) USING (column_name)
    WHERE stored_type IS DISTINCT FROM wanted_type
    UNION ALL FROM marked SELECT 'customer_id_not_null', 'critical', count(*), count(*) - count(customer_id), NULL, NULL
    UNION ALL FROM marked SELECT 'customer_id_unique', 'critical', NULL, count(*) FILTER (repeated),
        count(DISTINCT [customer_id]), NULL
    UNION ALL FROM marked SELECT 'customer_status_domain', 'error', count(*),
        count(*) - count(*) FILTER (customer_status IN ('active', 'inactive')), NULL, NULL
    UNION ALL FROM marked SELECT 'customer_segment_domain', 'error', count(*),
        count(*) - count(*) FILTER (customer_segment IN ('mass', 'premium', 'corporate')), NULL, NULL
    UNION ALL FROM marked SELECT 'state_completeness', 'warning', count(*), count(*) - count(state), NULL, 0.99
    UNION ALL FROM marked SELECT 'row_count_expected', 'error', NULL, (count(*) NOT BETWEEN 4500 AND 5500)::INT,
        count(*), NULL
)
FROM {{suite_verdicts}}
