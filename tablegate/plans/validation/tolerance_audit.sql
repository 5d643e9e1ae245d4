WITH audited AS (
    SELECT *, kind IN ('column_set', 'not_null', 'unique') AS is_strict,
        usable AND (is_strict OR min_value IS NOT NULL) AS ran,
        CASE WHEN NOT ran THEN NULL
            WHEN kind = 'column_set' THEN stored_count
            WHEN kind = 'not_null' THEN failed_rows
            WHEN kind = 'unique' THEN total_rows - distinct_values
            ELSE (total_rows - failed_rows) / nullif(total_rows, 0) END::DOUBLE AS figure,
        CASE WHEN NOT ran THEN NULL WHEN kind = 'column_set' THEN len(allowed) WHEN is_strict THEN 0
            ELSE min_value END::DOUBLE AS threshold
    FROM {{bronze_results}}
    WHERE suite = 'audit'
)
SELECT rule_id, dataset, rule, severity,
    CASE WHEN ran AND if(is_strict, failed_rows = 0, figure >= threshold) THEN 'PASS' ELSE 'FAIL' END AS status,
    figure AS observed, threshold
FROM audited
