WITH numbers AS (
    SELECT column_ref, if(isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS number,
        quantile_cont(number, 0.25) OVER (PARTITION BY column_ref) AS q1,
        quantile_cont(number, 0.75) OVER (PARTITION BY column_ref) AS q3
    FROM unnest([
        'orders.order_amount', 'orders.quantity', 'orders.discount_rate', 'payments.amount_paid',
        'events.session_duration_seconds'
    ]) AS wanted (column_ref)
    LEFT JOIN {{bronze_cells}} USING (column_ref)
)
SELECT column_ref, count(number) AS value_count, q1, q3,
    count(*) FILTER (greatest(q1 - 1.5 * (q3 - q1) - number, number - q3 - 1.5 * (q3 - q1)) > 1e-9) AS outlier_rows,
    outlier_rows / greatest(value_count, 1) AS outlier_rate, if(outlier_rate <= 0.01, 'PASS', 'FAIL') AS status
FROM numbers
GROUP BY column_ref, q1, q3
