WITH counted AS (
    SELECT dataset, column_name, cell, count(*) AS rows,
        if(stored_type IN ('int', 'bigint', 'double'), try_cast(cell AS DOUBLE), NULL) AS number,
        if(stored_type IN ('date', 'timestamp_ntz'), try_cast(cell AS TIMESTAMP), NULL) AS moment,
        if(stored_type = 'string', length(cell), NULL) AS size
    FROM {{bronze_cells}}
    GROUP BY dataset, column_name, stored_type, cell
)
SELECT dataset, column_name, coalesce(sum(rows), 0)::BIGINT AS total_rows,
    coalesce(sum(rows) FILTER (cell IS NULL), 0)::BIGINT AS missing_rows, count(cell) AS distinct_values,
    coalesce(max(rows) FILTER (cell IS NOT NULL), 0) AS top_value_rows, min(number) AS min_number,
    max(number) AS max_number, min(moment) AS min_time, max(moment) AS max_time, max(size)::INT AS max_length
FROM {{stored_columns}} LEFT JOIN counted USING (dataset, column_name)
GROUP BY dataset, column_name
