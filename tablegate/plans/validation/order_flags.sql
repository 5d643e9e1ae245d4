-- Every raw order with one flag per standard rule, true where the row breaks it.
SELECT o.*,
    order_id IS NULL AS order_id_not_null,
    count(*) OVER (PARTITION BY order_id) > 1 AS order_id_unique,
    customer_id IS NULL AS customer_id_not_null,
    NOT EXISTS (FROM bronze_customers c WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id)
        AS customer_id_referential_integrity,
    NOT EXISTS (FROM bronze_products p WHERE p.product_id IS NOT DISTINCT FROM o.product_id)
        AS product_id_referential_integrity,
    coalesce(order_status NOT IN ('completed', 'cancelled', 'returned', 'pending'), true) AS order_status_domain,
    coalesce(channel NOT IN ('app', 'web', 'store', 'marketplace', 'unknown'), true) AS channel_domain,
    coalesce(quantity <= 0, true) AS quantity_positive,
    channel IS NULL AS channel_completeness,
    row_number() OVER () AS row_no
FROM bronze_orders o
