SELECT dataset, gold_name, count(ingest_seq) AS bronze_rows, count(*) FILTER (rejected) AS rejected_rows,
    count(*) FILTER (NOT rejected AND NOT in_silver) AS duplicate_rows,
    count(*) FILTER (in_silver AND NOT in_gold) AS orphan_rows, count(*) FILTER (in_gold) AS gold_rows
FROM dataset_catalog LEFT JOIN {{row_fates}} USING (dataset)
GROUP BY ALL
