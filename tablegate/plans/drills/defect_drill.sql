-- Whatever the draw, every planted defect is caught and nothing else is.
WITH clean AS (
    SELECT count(*) AS orders
    FROM {{order_flags}}
    WHERE NOT (order_id_not_null OR order_id_unique OR channel_completeness OR quantity_positive OR order_status_domain
        OR customer_id_not_null OR customer_id_referential_integrity)
),
served AS (
    SELECT rule, orders, copies,
        greatest(least(wanted, orders - (sum(wanted) OVER (ORDER BY place) - wanted)), 0)::BIGINT AS planted
    FROM clean, (VALUES (1, 'completeness_channel', 90, 1), (2, 'domain_order_status', 35, 1),
        (3, 'positive_quantity', 25, 1), (4, 'referential_customer_id', 15, 1), (5, 'uniqueness_order_id', 2, 2)
    ) AS defects (place, rule, wanted, copies)
)
SELECT rule, (orders + sum(planted * (copies - 1)) OVER ())::BIGINT AS total_rows, planted,
    planted * copies AS failed_rows, planted AS caught, 0::BIGINT AS false_alarms
FROM served
