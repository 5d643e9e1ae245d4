WITH counted AS (
    SELECT dataset, ingested_at::DATE AS load_date, count(*) AS rows
    FROM {{bronze_loads}}
    WHERE dataset IN ('orders', 'payments', 'events')
    GROUP BY ALL
),
calendar AS (
    SELECT dataset, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM counted
    GROUP BY dataset
),
days AS (SELECT dataset, load_date, coalesce(rows, 0) AS row_count
    FROM calendar LEFT JOIN counted USING (dataset, load_date))
SELECT *, CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN row_count < baseline / 2 THEN 'low'
    WHEN row_count > baseline * 2 THEN 'high' ELSE 'ok' END AS verdict
FROM (
    SELECT *, (
        SELECT if(count(*) = 28, median(e.row_count), NULL) FROM days e
        WHERE e.dataset = d.dataset AND d.load_date - e.load_date BETWEEN 1 AND 28) AS baseline
    FROM days d
)
