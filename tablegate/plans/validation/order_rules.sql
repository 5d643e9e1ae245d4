-- The standard rules that a single order row can break.
FROM (VALUES ('order_id_not_null', 'critical'), ('order_id_unique', 'critical'), ('customer_id_not_null', 'critical'),
    ('customer_id_referential_integrity', 'critical'), ('product_id_referential_integrity', 'critical'),
    ('order_status_domain', 'error'), ('channel_domain', 'error'), ('quantity_positive', 'error'),
    ('channel_completeness', 'warning')
) AS rules (rule, severity)
