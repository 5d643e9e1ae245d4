-- DuckDB counts edits in bytes, so each character beyond ASCII is first replaced by a single one.
WITH invalid AS (
    SELECT rule_id, dataset, column_name, cell AS invalid_value, allowed, count(*) AS value_rows
    FROM quality_rules JOIN {{bronze_cells}} USING (dataset, column_name)
    WHERE suite = 'standard' AND kind = 'domain' AND NOT list_contains(allowed, cell)
    GROUP BY ALL
),
candidates AS (
    SELECT *, levenshtein(regexp_replace(lower(trim(invalid_value, ' ')), '[^ -~]', '?', 'g'), candidate) AS distance,
        distance <= 2 AND 2 * distance < length(candidate) AS near
    FROM (SELECT *, unnest(allowed) AS candidate FROM invalid)
)
SELECT rule_id, dataset, column_name, invalid_value, value_rows,
    first(candidate ORDER BY distance, candidate) FILTER (near) AS suggestion, min(distance::INT) FILTER (near) AS edits
FROM candidates
GROUP BY ALL
