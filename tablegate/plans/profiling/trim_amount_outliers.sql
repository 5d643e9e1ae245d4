WITH RECURSIVE trimmed (product_id, order_rows, passes, amounts) AS (
    SELECT product_id, count(*), 0, list(order_amount)
    FROM bronze_orders
    WHERE product_id IS NOT NULL AND isfinite(order_amount) AND order_amount > 0
    GROUP BY product_id
    UNION ALL
    SELECT product_id, order_rows, passes + 1, [amount FOR amount IN amounts IF abs(ln(amount) - mean) <= reach] AS kept
    FROM (
        SELECT *, list_avg([ln(amount) FOR amount IN amounts]) AS mean,
            3 * list_stddev_pop([ln(amount) FOR amount IN amounts]) + 1e-9 AS reach
        FROM trimmed
    )
    WHERE passes < 10 AND len(kept) < len(amounts)
)
SELECT product_id, order_rows, order_rows - len(amounts) AS outlier_rows, passes AS trim_rounds,
    list_min(amounts) AS lowest_kept, list_max(amounts) AS highest_kept,
    exp(list_avg([ln(amount) FOR amount IN amounts])) AS typical_amount
FROM trimmed
QUALIFY passes = max(passes) OVER (PARTITION BY product_id)
