SELECT coalesce(strftime(order_date, '%Y-Q') || quarter(order_date), 'undated') AS order_quarter,
    count(*) AS order_count, count(*) / sum(count(*)) OVER () AS order_share
FROM {{repair_orders}}
GROUP BY order_quarter
