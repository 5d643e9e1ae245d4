SELECT *, if(bool_and(finding = 'ok') OVER (PARTITION BY dataset), 'PASS', 'FAIL') AS dataset_status
FROM (
    SELECT dataset, column_name, data_type AS expected_type,
        CASE stored_type WHEN 'bigint' THEN 'int64' WHEN 'int' THEN 'int32' WHEN 'timestamp_ntz' THEN 'timestamp'
            ELSE stored_type END AS actual_type,
        CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'unexpected'
            WHEN actual_type <> expected_type THEN 'wrong_type' ELSE 'ok' END AS finding
    FROM contract_columns FULL JOIN {{stored_columns}} USING (dataset, column_name)
)
