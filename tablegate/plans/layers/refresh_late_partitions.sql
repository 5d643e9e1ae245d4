SELECT order_date, count(*) FILTER (ingested_at < TIMESTAMP '2025-12-01') AS rows_before, count(*) AS rows_after,
    rows_after > rows_before AS replaced
FROM bronze_orders
GROUP BY order_date
