WITH times AS (
    SELECT dataset, column_name, try_cast(cell AS TIMESTAMP)::DATE AS day FROM {{bronze_cells}}
    UNION ALL SELECT dataset, 'ingested_at', ingested_at::DATE FROM {{bronze_loads}}
)
SELECT c.dataset, cutoff_date,
    count(column_name) FILTER (day IS NULL OR day >= cutoff_date) AS kept_rows,
    count(column_name) FILTER (day < cutoff_date) AS expired_rows,
    count(column_name) FILTER (day IS NULL) AS undated_rows,
    min(day) FILTER (day >= cutoff_date) AS oldest_kept
FROM (SELECT *, DATE '2026-07-01' - retention_days AS cutoff_date FROM dataset_catalog) c
LEFT JOIN times t ON t.dataset = c.dataset AND t.column_name = c.time_column
GROUP BY ALL
