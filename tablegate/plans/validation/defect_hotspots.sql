WITH judged AS (
    SELECT strftime(o.ingested_at, '%Y-%m') AS month,
        if(channel IN ('app', 'web', 'store', 'marketplace'), channel, 'other') AS sold_by,
        if(customer_segment IN ('mass', 'premium', 'corporate'), customer_segment, 'other') AS segment,
        NOT coalesce(order_status IN ('completed', 'cancelled', 'returned', 'pending') AND quantity >= 1
            AND c.customer_id IS NOT NULL, false) AS bad
    FROM bronze_orders o LEFT JOIN {{first_customers}} c ON c.customer_id = o.customer_id
)
SELECT coalesce(month, 'ALL') AS load_month, coalesce(sold_by, 'ALL') AS channel,
    coalesce(segment, 'ALL') AS customer_segment, count(*) AS total_rows, count(*) FILTER (bad) AS bad_rows,
    bad_rows / total_rows AS bad_rate, bad_rate / nullif((SELECT avg(bad::INT) FROM judged), 0) AS lift
FROM judged
GROUP BY CUBE (month, sold_by, segment)
HAVING count(*) > 0
