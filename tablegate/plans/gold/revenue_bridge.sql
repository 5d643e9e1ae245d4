SELECT coalesce(strftime(order_date, '%Y-%m'), 'undated') AS order_month,
    count(*) AS bronze_rows,
    count(*) FILTER (NOT is_first) AS duplicate_rows,
    count(*) FILTER (is_first AND NOT has_customer) AS orphan_rows,
    count(*) FILTER (is_first AND has_customer) AS gold_rows,
    coalesce(sum(amount), 0) AS bronze_amount,
    coalesce(sum(amount) FILTER (NOT is_first), 0) AS duplicate_amount,
    coalesce(sum(amount) FILTER (is_first AND NOT has_customer), 0) AS orphan_amount,
    coalesce(sum(amount) FILTER (is_first AND has_customer), 0) AS gold_amount
FROM (SELECT *, if(isnan(order_amount), NULL, order_amount) AS amount FROM {{order_versions}})
GROUP BY order_month
