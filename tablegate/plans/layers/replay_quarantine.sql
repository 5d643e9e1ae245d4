WITH cells AS MATERIALIZED (SELECT DISTINCT * FROM {{bronze_cells}}),
parents AS (SELECT dataset, column_name, cell, min(ingested_at) AS arrived_at FROM cells GROUP BY ALL),
tested AS (
    SELECT c.dataset, c.ingest_seq, rule,
        CASE kind
            WHEN 'domain' THEN c.cell IS NULL OR NOT list_contains(allowed, c.cell)
            WHEN 'positive' THEN c.cell IS NULL OR c.cell::DOUBLE <= 0
            WHEN 'not_future' THEN c.cell IS NULL OR c.cell::TIMESTAMP > TIMESTAMP '2025-12-31 23:59:59'
            WHEN 'foreign_key' THEN arrived_at IS NULL
            WHEN 'not_null' THEN c.cell IS NULL END AS broken_now,
        broken_now OR arrived_at > c.ingested_at AS broken_then
    FROM (FROM {{bronze_results}} WHERE usable) r
    JOIN cells c USING (dataset, column_name)
    LEFT JOIN cells s ON s.dataset = c.dataset AND s.ingest_seq = c.ingest_seq AND s.column_name = r.scope_column
    LEFT JOIN parents p
        ON p.dataset = r.parent_dataset AND p.column_name = r.parent_column AND p.cell IS NOT DISTINCT FROM c.cell
    WHERE suite = 'standard' AND (r.scope_column IS NULL OR s.cell = coalesce(r.scope_value, s.cell))
),
reasons AS (
    SELECT dataset, ingest_seq, string_agg(rule, ',' ORDER BY rule) AS rules_before,
        coalesce(string_agg(rule, ',' ORDER BY rule) FILTER (broken_now), '') AS rules_after
    FROM tested WHERE broken_then GROUP BY ALL
)
SELECT dataset, ingest_seq, key_value, rules_before, rules_after, if(rules_after = '', 'released', 'held') AS outcome
FROM {{bronze_loads}} JOIN reasons USING (dataset, ingest_seq)
WHERE dataset IN ('orders', 'payments', 'events')
