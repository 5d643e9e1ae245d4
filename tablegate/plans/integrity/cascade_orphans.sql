-- The links are at most two deep, so a third sweep would find nothing.
WITH loads AS (SELECT DISTINCT dataset, ingest_seq, key_value FROM {{bronze_loads}}),
links AS MATERIALIZED (
    SELECT DISTINCT dataset, ingest_seq, key_value, column_name, parent_dataset, cell AS parent_key
    FROM {{bronze_cells}} JOIN contract_columns USING (dataset, column_name) JOIN loads USING (dataset, ingest_seq)
    WHERE parent_dataset IS NOT NULL AND cell IS NOT NULL
),
first_sweep AS (
    FROM links l ANTI JOIN loads p ON p.dataset = l.parent_dataset AND p.key_value::VARCHAR = l.parent_key
),
remaining AS (FROM loads ANTI JOIN first_sweep USING (dataset, ingest_seq)),
second_sweep AS (
    FROM (FROM links SEMI JOIN remaining USING (dataset, ingest_seq)) l
    ANTI JOIN remaining p ON p.dataset = l.parent_dataset AND p.key_value::VARCHAR = l.parent_key
)
SELECT dataset, ingest_seq, key_value, removal_round,
    string_agg(column_name, ',' ORDER BY column_name) AS broken_columns
FROM (SELECT *, 1 AS removal_round FROM first_sweep UNION ALL SELECT *, 2 FROM second_sweep)
GROUP BY ALL
