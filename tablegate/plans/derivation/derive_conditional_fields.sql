SELECT p.ingest_seq, payment_id, p.order_id,
    if(payment_status IN ('approved', 'refunded'), if(isnan(order_amount), NULL, order_amount), 0) AS expected_amount,
    if(payment_method = 'credit_card', installments, 1) AS expected_installments,
    if(order_status = 'completed', if(isnan(delivery_days), NULL, delivery_days), NULL) AS expected_delivery_days
FROM bronze_payments p LEFT JOIN {{identified_orders}} o ON o.order_id = p.order_id
