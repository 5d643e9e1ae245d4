WITH checks AS (
    SELECT dataset, 60 * (cadence_minutes + sla_minutes) AS allowed,
        unnest(generate_series(TIMESTAMP '2025-01-01 23:59:59', TIMESTAMP '2025-12-31 23:59:59', INTERVAL 1 DAY))
            AS moment
    FROM dataset_catalog
)
SELECT c.dataset, moment::DATE AS check_date, ingested_at AS newest_load,
    (epoch_us(moment) - epoch_us(ingested_at)) // 1000000 AS age_seconds,
    if(age_seconds <= allowed, 'PASS', 'FAIL') AS status
FROM checks c ASOF LEFT JOIN {{bronze_loads}} l ON l.dataset = c.dataset AND l.ingested_at <= c.moment
