WITH tallies (rule, severity, total, failed, figure, minimum) AS (
    SELECT rule, severity, count(broken), count(*) FILTER (broken),
        CASE rule WHEN 'payment_id_unique' THEN count(DISTINCT [payment_id]) FILTER (broken IS NOT NULL) END, NULL
    FROM (VALUES ('payment_id_not_null', 'critical'), ('payment_id_unique', 'critical'),
        ('order_id_referential_integrity', 'critical'), ('payment_method_domain', 'error'),
        ('payment_status_domain', 'error'), ('amount_paid_positive', 'error')
    ) AS rules (rule, severity)
    LEFT JOIN {{payment_checks}} USING (rule)
    GROUP BY rule, severity
    UNION ALL
    SELECT 'row_count_expected', 'error', NULL, (count(*) NOT BETWEEN 28000 AND 32000)::INT, count(*), NULL
    FROM bronze_payments
)
FROM {{suite_verdicts}}
