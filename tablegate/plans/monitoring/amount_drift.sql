WITH amounts AS (
    SELECT date_trunc('month', ingested_at) AS month, order_amount FROM bronze_orders WHERE NOT isnan(order_amount)
),
curves AS (
    SELECT month::DATE AS month_start,
        (sum(is_own::INT) OVER whole)::BIGINT AS value_count,
        (sum(1 - is_own::INT) OVER whole)::BIGINT AS previous_count,
        sum(is_own::INT) OVER up_to AS own, sum(1 - is_own::INT) OVER up_to AS previous
    FROM (SELECT *, true AS is_own FROM amounts UNION ALL SELECT month + INTERVAL 1 MONTH, order_amount, false
        FROM amounts)
    WINDOW whole AS (PARTITION BY month), up_to AS (PARTITION BY month ORDER BY order_amount)
)
SELECT month_start, value_count, previous_count, max(abs(own / value_count - previous / previous_count)) AS distance
FROM curves
WHERE value_count > 0 AND previous_count > 0
GROUP BY ALL
