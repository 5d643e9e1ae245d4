WITH flags AS (
    SELECT event_id,
        event_id IS NULL AS event_id_not_null,
        count(*) OVER (PARTITION BY event_id) > 1 AS event_id_unique,
        NOT EXISTS (FROM bronze_customers c WHERE c.customer_id IS NOT DISTINCT FROM e.customer_id)
            AS customer_id_referential_integrity,
        CASE WHEN order_id IS NOT NULL THEN NOT EXISTS (FROM bronze_orders o WHERE o.order_id = e.order_id) END
            AS order_id_referential_integrity,
        coalesce(event_timestamp > TIMESTAMP '2025-12-31 23:59:59', true) AS event_timestamp_freshness,
        coalesce(event_type NOT IN (
            'page_view', 'search', 'add_to_cart', 'checkout_started', 'purchase', 'support_contact'
        ), true) AS event_type_domain,
        coalesce(device_type NOT IN ('mobile', 'desktop', 'tablet'), true) AS device_type_domain,
        coalesce(session_duration_seconds <= 0, true) AS session_duration_seconds_positive
    FROM bronze_events e
),
tallies (rule, severity, total, failed, figure, minimum) AS (
    SELECT rule, severity, count(broken), count(*) FILTER (broken),
        CASE rule WHEN 'event_id_unique' THEN count(DISTINCT [event_id]) FILTER (broken IS NOT NULL) END, NULL
    FROM (VALUES ('event_id_not_null', 'critical'), ('event_id_unique', 'critical'),
        ('customer_id_referential_integrity', 'critical'), ('order_id_referential_integrity', 'critical'),
        ('event_timestamp_freshness', 'critical'), ('event_type_domain', 'error'), ('device_type_domain', 'error'),
        ('session_duration_seconds_positive', 'error')
    ) AS rules (rule, severity)
    LEFT JOIN (FROM flags UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (event_id))))) USING (rule)
    GROUP BY rule, severity
    HAVING count(broken) > 0 OR rule <> 'order_id_referential_integrity'
    UNION ALL
    SELECT 'row_count_expected', 'error', NULL, (count(*) NOT BETWEEN 55000 AND 65000)::INT, count(*), NULL
    FROM bronze_events
)
FROM {{suite_verdicts}}
