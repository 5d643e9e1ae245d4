WITH loads AS {{bronze_loads}},
repeated AS (
    SELECT dataset, key_value, count(*) AS row_count, count(DISTINCT ingest_seq) AS log_entries,
        min(ingest_seq) AS first_seq
    FROM loads
    WHERE key_value IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
),
cells AS MATERIALIZED (
    SELECT DISTINCT dataset, key_value, ingest_seq, column_name, cell
    FROM {{bronze_cells}}
    JOIN (SELECT DISTINCT * FROM loads SEMI JOIN repeated USING (dataset, key_value)) USING (dataset, ingest_seq)
),
contents AS (
    SELECT dataset, key_value, count(DISTINCT content) AS versions
    FROM (SELECT dataset, key_value, ingest_seq, list(cell ORDER BY column_name) AS content FROM cells GROUP BY ALL)
    GROUP BY ALL
),
differences AS (
    SELECT dataset, key_value,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (variants > 1), '') AS differing_columns
    FROM (SELECT dataset, key_value, column_name, count(DISTINCT [cell]) AS variants FROM cells GROUP BY ALL)
    GROUP BY ALL
)
SELECT dataset, key_value, row_count, log_entries, versions, differing_columns, first_seq
FROM repeated JOIN contents USING (dataset, key_value) JOIN differences USING (dataset, key_value)
