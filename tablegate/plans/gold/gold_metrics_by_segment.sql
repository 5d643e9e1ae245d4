WITH facts AS (
    SELECT coalesce(c.customer_segment, 'unknown') AS customer_segment, coalesce(p.department, 'unknown') AS department,
        o.order_id, o.customer_id, o.order_status, if(isnan(o.order_amount), NULL, o.order_amount) AS amount
    FROM {{repair_orders}} o
    LEFT JOIN {{first_customers}} c ON c.customer_id = o.customer_id
    LEFT JOIN {{first_products}} p ON p.product_id = o.product_id
),
approvals AS (
    SELECT customer_segment, department, avg(if(payment_status = 'approved', 1, 0)) AS rate
    FROM facts JOIN bronze_payments USING (order_id)
    GROUP BY ALL
)
SELECT customer_segment, department, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(amount), 0) AS total_amount, median(amount) AS median_amount,
    avg(if(order_status = 'completed', 1, 0)) AS completed_rate, max(rate) AS approved_rate
FROM facts LEFT JOIN approvals USING (customer_segment, department)
GROUP BY customer_segment, department
