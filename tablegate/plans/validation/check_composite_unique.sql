WITH sizes (dataset, size) AS (
    SELECT 'orders', count(*) FROM bronze_orders
    GROUP BY customer_id, product_id, order_date, if(isnan(order_amount), NULL, order_amount)
    UNION ALL SELECT 'payments', count(*) FROM bronze_payments GROUP BY order_id, payment_status
    UNION ALL SELECT 'events', count(*) FROM bronze_events GROUP BY customer_id, event_timestamp, event_type
    UNION ALL SELECT unnest(['orders', 'payments', 'events']), 0
)
SELECT dataset, sum(size)::BIGINT AS total_rows, count(*) FILTER (size > 0) AS distinct_keys,
    sum(if(size > 1, size, 0))::BIGINT AS failed_rows, total_rows - distinct_keys AS surplus_rows,
    max(size) AS largest_group, if(failed_rows = 0, 'PASS', 'FAIL') AS status
FROM sizes
GROUP BY dataset
