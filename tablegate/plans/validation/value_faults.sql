-- Each value of the table cells, which the enclosing query defines, tested against its column's contract.
SELECT cells.*, is_nullable, is_key, accepted_values, value_bounds, parent_dataset,
    cell IS NULL AND NOT is_nullable AS wrongly_missing,
    coalesce(NOT list_contains(accepted_values, cell), false) AS unaccepted,
    coalesce(NOT list_bool_and([
        CASE words[2] WHEN '>=' THEN try_cast(cell AS DOUBLE) >= words[3]::DOUBLE
            WHEN '<=' THEN try_cast(cell AS DOUBLE) <= words[3]::DOUBLE
            WHEN '>' THEN try_cast(cell AS DOUBLE) > words[3]::DOUBLE
            WHEN '<' THEN try_cast(cell AS DOUBLE) < words[3]::DOUBLE END
        FOR words IN [string_split(bound, ' ') FOR bound IN value_bounds]
    ]), false) AS out_of_bounds
FROM cells JOIN contract_columns USING (column_ref)
