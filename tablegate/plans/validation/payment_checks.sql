-- One row per raw payment row and standard rule that covers it.
FROM (
    SELECT ingest_seq, payment_id, row_number() OVER () AS row_no,
        payment_id IS NULL AS payment_id_not_null,
        count(*) OVER (PARTITION BY payment_id) > 1 AS payment_id_unique,
        NOT EXISTS (FROM bronze_orders o WHERE o.order_id IS NOT DISTINCT FROM p.order_id)
            AS order_id_referential_integrity,
        coalesce(payment_method NOT IN ('pix', 'credit_card', 'boleto', 'wallet'), true) AS payment_method_domain,
        coalesce(payment_status NOT IN ('approved', 'refunded', 'failed', 'pending'), true) AS payment_status_domain,
        CASE WHEN payment_status = 'approved' THEN coalesce(amount_paid <= 0 OR isnan(amount_paid), true) END
            AS amount_paid_positive
    FROM bronze_payments p
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (ingest_seq, payment_id, row_no))))
