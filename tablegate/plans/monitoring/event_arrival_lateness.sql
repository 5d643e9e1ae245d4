SELECT ingested_at::DATE AS load_date, count(*) AS event_rows, count(*) FILTER (lag < 0) AS early_rows,
    count(*) FILTER (lag > 1500) AS late_rows, quantile_cont(lag, 0.95) FILTER (lag >= 0) AS p95_lag,
    max(lag::BIGINT) FILTER (lag >= 0) AS max_lag
FROM (SELECT ingested_at, floor((epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6) AS lag FROM bronze_events)
WHERE lag IS NOT NULL
GROUP BY load_date
