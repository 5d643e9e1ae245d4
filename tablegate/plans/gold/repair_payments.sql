SELECT * EXCLUDE (ingested_at) REPLACE (
    if(payment_method IN ('pix', 'credit_card', 'boleto', 'wallet'), payment_method, 'wallet') AS payment_method)
FROM bronze_payments p
WHERE EXISTS (FROM {{repair_orders}} o WHERE o.order_id IS NOT DISTINCT FROM p.order_id)
