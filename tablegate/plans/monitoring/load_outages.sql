SELECT dataset, silent_from, resumed_at, rows_per_second * seconds AS expected_rows, seconds // 60 AS silent_minutes,
    coalesce(expected_rows >= 5, false) AS rows_were_due
FROM (
    SELECT dataset, ingested_at AS silent_from, lead(ingested_at) OVER (feed ORDER BY ingested_at) AS resumed_at,
        coalesce(resumed_at, max(ingested_at) OVER ()) AS silent_until,
        (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS seconds,
        count(*) OVER feed / nullif((max(micros) OVER feed - min(micros) OVER feed) // 1000000, 0) AS rows_per_second
    FROM (SELECT *, epoch_us(ingested_at) AS micros FROM {{bronze_loads}})
    WINDOW feed AS (PARTITION BY dataset)
) JOIN dataset_catalog USING (dataset)
WHERE silent_until > silent_from + to_minutes(cadence_minutes + sla_minutes)
