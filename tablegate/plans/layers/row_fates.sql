-- Every raw row, with whether its contract rejects it and whether it is in silver and in gold.
WITH RECURSIVE cells AS (
    SELECT c.* REPLACE (if(accepted_values IS NULL, cell, lower(trim(cell, ' '))) AS cell)
    FROM {{bronze_cells}} c JOIN contract_columns USING (column_ref)
),
faults AS MATERIALIZED {{value_faults}},
loads AS (
    SELECT *, (dataset, ingest_seq) IN (
        SELECT (dataset, ingest_seq) FROM faults WHERE wrongly_missing OR unaccepted OR out_of_bounds) AS rejected
    FROM {{bronze_loads}}
),
silver AS MATERIALIZED (
    FROM loads WHERE NOT rejected QUALIFY row_number() OVER (PARTITION BY dataset, key_value ORDER BY ingest_seq) = 1
),
links AS MATERIALIZED (
    SELECT DISTINCT dataset, key_value, parent_dataset, cell AS parent_key
    FROM silver JOIN faults USING (dataset, ingest_seq)
    WHERE parent_dataset IS NOT NULL AND cell IS NOT NULL
),
orphans AS (
    SELECT dataset, key_value FROM links l
    WHERE NOT EXISTS (FROM silver p WHERE p.dataset = l.parent_dataset AND p.key_value::VARCHAR = l.parent_key)
    UNION
    SELECT l.dataset, l.key_value
    FROM links l JOIN orphans p ON p.dataset = l.parent_dataset AND p.key_value::VARCHAR = l.parent_key
)
SELECT *, in_silver AND NOT EXISTS (FROM orphans o WHERE o.dataset = l.dataset AND o.key_value = l.key_value) AS in_gold
FROM (
    SELECT *, (dataset, ingest_seq) IN (SELECT (dataset, ingest_seq) FROM silver)
        AND row_number() OVER (PARTITION BY dataset, ingest_seq) = 1 AS in_silver
    FROM loads
) l
