WITH gold AS {{repair_orders}},
numbers (column_name, number) AS (
    SELECT 'order_amount', order_amount FROM gold WHERE isfinite(order_amount)
    UNION ALL SELECT 'quantity', quantity FROM gold
    UNION ALL SELECT unnest(['order_amount', 'quantity']), NULL
)
SELECT column_name, count(number) AS value_count, avg(number) AS mean_value, median(number) AS median_value,
    quantile_cont(number, 0.95) AS p95, quantile_cont(number, 0.99) AS p99
FROM numbers
GROUP BY column_name
