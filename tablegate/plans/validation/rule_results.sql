-- Every rule of the table suite_rules, evaluated on the table cells. The enclosing query defines both.
WITH stored AS {{stored_columns}},
judged AS (
    SELECT r.*, coalesce(
        r.dataset IN (SELECT dataset FROM stored)
        AND (r.scope_column IS NULL OR scoped.column_name IS NOT NULL)
        AND CASE r.kind
            WHEN 'row_count' THEN true
            WHEN 'schema' THEN r.allowed IS NOT NULL
            WHEN 'column_set' THEN r.allowed IS NOT NULL
            WHEN 'not_null' THEN tested.column_name IS NOT NULL
            WHEN 'unique' THEN tested.column_name IS NOT NULL
            WHEN 'completeness' THEN tested.column_name IS NOT NULL AND r.min_value IS NOT NULL
            WHEN 'domain' THEN tested.column_name IS NOT NULL AND r.allowed IS NOT NULL
            WHEN 'positive' THEN tested.stored_type IN ('int', 'bigint', 'double')
            WHEN 'not_future' THEN tested.stored_type IN ('date', 'timestamp_ntz')
            WHEN 'foreign_key' THEN tested.stored_type = parent.stored_type
        END, false) AS usable
    FROM suite_rules r
    LEFT JOIN stored tested ON tested.dataset = r.dataset AND tested.column_name = r.column_name
    LEFT JOIN stored scoped ON scoped.dataset = r.dataset AND scoped.column_name = r.scope_column
    LEFT JOIN stored parent ON parent.dataset = r.parent_dataset AND parent.column_name = r.parent_column
),
one_column AS (SELECT dataset, min(column_name) AS any_column FROM stored GROUP BY dataset),
scopes AS (
    SELECT DISTINCT r.rule_id, c.ingest_seq
    FROM judged r JOIN one_column USING (dataset)
    JOIN cells c ON c.dataset = r.dataset AND c.column_name = coalesce(r.scope_column, any_column)
    WHERE r.usable AND (r.scope_column IS NULL OR c.cell = coalesce(r.scope_value, c.cell))
),
covered AS (
    SELECT r.*, c.cell, c.ingest_seq, count(*) OVER (PARTITION BY r.rule_id, c.cell) AS sharing
    FROM judged r JOIN one_column USING (dataset) JOIN scopes s USING (rule_id)
    JOIN cells c ON c.dataset = r.dataset AND c.column_name = coalesce(r.column_name, any_column)
        AND c.ingest_seq = s.ingest_seq
),
counted AS (
    SELECT rule_id, count(*) AS scope_rows, count(DISTINCT [c.cell]) AS distinct_values,
        count(*) FILTER (CASE kind
            WHEN 'domain' THEN c.cell IS NULL OR NOT list_contains(allowed, c.cell)
            WHEN 'positive' THEN c.cell IS NULL OR c.cell::DOUBLE <= 0
            WHEN 'not_future' THEN c.cell IS NULL OR c.cell::TIMESTAMP > TIMESTAMP '2025-12-31 23:59:59'
            WHEN 'unique' THEN sharing > 1
            WHEN 'foreign_key' THEN p.dataset IS NULL
            ELSE c.cell IS NULL END) AS broken_rows
    FROM covered c
    LEFT JOIN (SELECT DISTINCT dataset, column_name, cell FROM cells) p
        ON p.dataset = c.parent_dataset AND p.column_name = c.parent_column AND p.cell IS NOT DISTINCT FROM c.cell
    GROUP BY rule_id
),
layouts AS (
    SELECT dataset, list(column_name) AS names, list(column_name || ':' || stored_type) AS pairs
    FROM stored GROUP BY dataset
),
measured AS (
    SELECT judged.*, len(names) AS stored_count, coalesce(distinct_values, 0) AS distinct_values,
        CASE WHEN usable THEN coalesce(scope_rows, 0) END AS total_rows,
        CASE WHEN NOT usable THEN 0
            WHEN kind = 'row_count' THEN coalesce(total_rows < min_value OR total_rows > max_value, false)::INT
            WHEN kind = 'column_set' THEN list_unique(names || allowed) - len(list_intersect(names, allowed))
            WHEN kind = 'schema' THEN list_unique(names || [split_part(pair, ':', 1) FOR pair IN allowed])
                - len(list_intersect(pairs, allowed))
            ELSE coalesce(broken_rows, 0) END::BIGINT AS failed_rows
    FROM judged LEFT JOIN counted USING (rule_id) LEFT JOIN layouts USING (dataset)
)
SELECT *,
    CASE WHEN NOT usable OR kind IN ('schema', 'column_set') THEN NULL
        WHEN kind = 'unique' THEN distinct_values
        WHEN kind = 'row_count' THEN total_rows
        WHEN total_rows = 0 THEN 0
        ELSE round_even(1e6 * (total_rows - failed_rows) / total_rows, 0) / 1e6 END::DOUBLE AS observed,
    CASE WHEN usable AND if(kind = 'completeness', observed >= min_value, failed_rows = 0) THEN 'PASS'
        ELSE 'FAIL' END AS status,
    usable AND kind = 'foreign_key' AND scope_column IS NOT NULL AND total_rows = 0 AS skipped
FROM measured
