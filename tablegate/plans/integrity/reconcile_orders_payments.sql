WITH first_payments AS (
    FROM bronze_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingest_seq) = 1
        AND order_id IS NOT NULL
),
pairs AS (
    SELECT order_id, o.ingest_seq AS order_seq, p.ingest_seq AS payment_seq,
        if(isnan(order_amount), NULL, order_amount) AS due, if(isnan(amount_paid), NULL, amount_paid) AS paid,
        coalesce(payment_date - order_date NOT BETWEEN 0 AND 2, true) AS wrong_date,
        payment_status IN ('approved', 'refunded') AND coalesce(abs(paid - due) > 0.015, true) AS wrong_amount
    FROM {{identified_orders}} o FULL JOIN first_payments p USING (order_id)
)
SELECT order_id,
    CASE WHEN count(order_seq) = 0 THEN 'no_order' WHEN count(payment_seq) = 0 THEN 'no_payment'
        WHEN count(payment_seq) > 1 THEN 'several_payments' WHEN bool_or(wrong_date) THEN 'date_out_of_range'
        WHEN bool_or(wrong_amount) THEN 'amount_differs' END AS finding,
    count(payment_seq) AS payment_count, max(due) AS order_amount, coalesce(sum(paid), 0) AS total_paid
FROM pairs
GROUP BY order_id
HAVING finding IS NOT NULL
