WITH sizes AS (
    SELECT column_ref, count(*) AS size, 100 * count(*) < sum(count(*)) OVER (PARTITION BY column_ref) AS rare
    FROM {{bronze_cells}}
    WHERE cell IS NOT NULL AND stored_type = 'string'
    GROUP BY column_ref, cell
)
SELECT column_ref, coalesce(sum(size), 0)::BIGINT AS value_count, count(size) AS categories,
    count(*) FILTER (rare) AS rare_categories, coalesce(sum(size) FILTER (rare), 0)::BIGINT AS rare_rows,
    rare_rows / greatest(value_count, 1) AS rare_rate, if(rare_rate <= 0.01, 'PASS', 'FAIL') AS status
FROM unnest([
    'customers.customer_status', 'customers.state', 'customers.city', 'orders.channel', 'events.device_type'
]) AS wanted (column_ref)
LEFT JOIN sizes USING (column_ref)
GROUP BY column_ref
