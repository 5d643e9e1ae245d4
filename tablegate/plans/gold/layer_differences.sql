-- The repair adds no rows.
WITH compared AS (
    SELECT dataset, column_name, sum(b.copies - coalesce(g.copies, 0)) AS removed,
        sum(g.copies) FILTER (b.cell IS DISTINCT FROM g.cell) AS changed
    FROM (SELECT dataset, ingest_seq, column_name, cell, count(*) AS copies FROM {{bronze_cells}} GROUP BY ALL) b
    LEFT JOIN (SELECT dataset, ingest_seq, column_name, cell, count(*) AS copies FROM {{gold_cells}} GROUP BY ALL) g
        USING (dataset, ingest_seq, column_name)
    GROUP BY ALL
)
SELECT dataset, 'changed' AS change, column_name, changed::BIGINT AS row_count FROM compared WHERE changed > 0
UNION SELECT dataset, 'removed', NULL, removed::BIGINT FROM compared WHERE removed > 0
