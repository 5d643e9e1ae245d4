WITH paid AS {{repair_payments}}
SELECT count(*) AS gold_orders,
    (SELECT count(*) FROM paid) AS gold_payments,
    (SELECT coalesce(sum(if(isnan(order_amount), NULL, order_amount)), 0) FROM bronze_orders)
        AS gross_order_amount_bronze,
    median(if(isnan(order_amount), NULL, order_amount)) AS median_order_amount,
    avg(if(order_status = 'completed', 1, 0)) AS completed_order_rate,
    (SELECT avg(if(payment_status = 'approved', 1, 0)) FROM paid) AS approved_payment_rate,
    (SELECT avg(if(event_type = 'purchase', 1, 0)) FROM bronze_events) AS event_purchase_share
FROM {{repair_orders}}
