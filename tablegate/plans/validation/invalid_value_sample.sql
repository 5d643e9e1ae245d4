WITH cells AS MATERIALIZED {{bronze_cells}}
SELECT rule_id, row_number() OVER (PARTITION BY rule_id ORDER BY min(ingest_seq))::INT AS sample_rank,
    dataset, column_name, cell AS invalid_value, min(ingest_seq) AS first_seq, count(*) AS value_rows
FROM quality_rules r JOIN cells c USING (dataset, column_name)
WHERE suite = 'standard' AND kind = 'domain' AND allowed IS NOT NULL
    AND (cell IS NULL OR NOT list_contains(allowed, cell))
    AND (scope_column IS NULL OR EXISTS (
        FROM cells s
        WHERE s.dataset = c.dataset AND s.ingest_seq = c.ingest_seq AND s.column_name = r.scope_column
            AND s.cell = coalesce(r.scope_value, s.cell)))
GROUP BY rule_id, dataset, column_name, cell
QUALIFY sample_rank <= 10
