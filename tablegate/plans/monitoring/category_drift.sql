WITH shares AS (
    SELECT column_ref, month_start, [cell] AS category, count(*) AS rows,
        count(*) / sum(count(*)) OVER (PARTITION BY column_ref, month_start) AS share
    FROM (SELECT *, date_trunc('month', ingested_at)::DATE AS month_start FROM {{bronze_cells}})
    WHERE column_ref IN (
        'orders.channel', 'orders.order_status', 'payments.payment_method', 'events.event_type', 'events.device_type')
    GROUP BY column_ref, month_start, cell
),
earlier AS (
    SELECT column_ref, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, category, share AS share_before
    FROM shares
)
SELECT column_ref, month_start, sum(rows)::BIGINT AS row_count, count(*) - count(share_before) AS new_categories,
    sum(abs(coalesce(share, 0) - coalesce(share_before, 0))) / 2 AS distance
FROM shares FULL JOIN earlier USING (column_ref, month_start, category)
GROUP BY ALL
HAVING count(share) > 0 AND count(share_before) > 0
