WITH cells AS MATERIALIZED {{bronze_cells}},
faults AS MATERIALIZED {{value_faults}},
outcomes (column_ref, check_name, broken) AS (
    SELECT column_ref, 'not_null', wrongly_missing FROM faults
    UNION ALL SELECT column_ref, 'unique', count(*) OVER (PARTITION BY column_ref, cell) > 1
        FROM faults WHERE cell IS NOT NULL AND is_key
    UNION ALL SELECT column_ref, 'accepted_values', unaccepted FROM faults WHERE cell IS NOT NULL
    UNION ALL SELECT column_ref, 'bounds', out_of_bounds FROM faults WHERE cell IS NOT NULL
    UNION ALL SELECT column_ref, 'reference',
        NOT EXISTS (FROM faults p WHERE p.is_key AND p.dataset = c.parent_dataset AND p.cell = c.cell)
        FROM faults c WHERE cell IS NOT NULL AND parent_dataset IS NOT NULL
),
checks AS (
    SELECT column_ref, is_key, unnest([
        if(is_nullable, NULL, 'not_null'), if(is_key, 'unique', NULL),
        if(accepted_values IS NULL, NULL, 'accepted_values'),
        if(value_bounds IS NULL, NULL, 'bounds'), if(parent_dataset IS NULL, NULL, 'reference')
    ]) AS check_name
    FROM contract_columns
)
SELECT column_ref, check_name, if(check_name = 'not_null' AND NOT is_key, 'warning', 'critical') AS severity,
    if(count(*) FILTER (broken) = 0, 'PASS', 'FAIL') AS status,
    count(broken) AS checked_rows, count(*) FILTER (broken) AS failed_rows
FROM checks LEFT JOIN outcomes USING (column_ref, check_name)
WHERE check_name IS NOT NULL
GROUP BY column_ref, check_name, is_key
