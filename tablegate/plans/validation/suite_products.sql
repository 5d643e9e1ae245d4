WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) > 1 AS repeated,
        count(*) OVER (PARTITION BY sku) > 1 AS shared_sku
    FROM bronze_products
),
tallies (rule, severity, total, failed, figure, minimum) AS (
    SELECT 'schema_columns_and_types', 'critical', NULL, count(*), NULL, NULL
    FROM (FROM {{stored_columns}} WHERE dataset = 'products')
    FULL JOIN (VALUES ('product_id', 'bigint'), ('sku', 'string'), ('department', 'string'), ('category', 'string'),
        ('unit_price', 'double'), ('cost_price', 'double'), ('supplier_id', 'bigint'), ('product_status', 'string')
    ) AS wanted (column_name, wanted_type) USING (column_name)
    WHERE stored_type IS DISTINCT FROM wanted_type
    UNION ALL FROM marked SELECT 'product_id_not_null', 'critical', count(*), count(*) - count(product_id), NULL, NULL
    UNION ALL FROM marked SELECT 'product_id_unique', 'critical', NULL, count(*) FILTER (repeated),
        count(DISTINCT [product_id]), NULL
    UNION ALL FROM marked SELECT 'sku_unique', 'critical', NULL, count(*) FILTER (shared_sku), count(DISTINCT [sku]),
        NULL
    UNION ALL FROM marked SELECT 'unit_price_positive', 'error', count(*),
        count(*) - count(*) FILTER (unit_price > 0 AND NOT isnan(unit_price)), NULL, NULL
    UNION ALL FROM marked SELECT 'cost_price_positive', 'error', count(*),
        count(*) - count(*) FILTER (cost_price > 0 AND NOT isnan(cost_price)), NULL, NULL
    UNION ALL FROM marked SELECT 'product_status_domain', 'error', count(*),
        count(*) - count(*) FILTER (product_status IN ('active', 'discontinued')), NULL, NULL
    UNION ALL FROM marked SELECT 'row_count_expected', 'error', NULL, (count(*) NOT BETWEEN 250 AND 350)::INT,
        count(*), NULL
)
FROM {{suite_verdicts}}
