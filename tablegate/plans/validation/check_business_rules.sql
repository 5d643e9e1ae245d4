-- Between Booleans, a <= b reads "a implies b" and is null if either is.
WITH verdicts (rule, kept) AS (
    SELECT 'cost_below_price', list(cost_price < unit_price)
    FROM bronze_products WHERE NOT (isnan(cost_price) OR isnan(unit_price))
    UNION ALL
    SELECT 'amount_formula',
        list(abs(order_amount - (quantity * unit_price_at_order * (1 - discount_rate) + shipping_amount)) <= 0.01)
    FROM bronze_orders
    WHERE NOT (isnan(order_amount) OR isnan(unit_price_at_order) OR isnan(discount_rate) OR isnan(shipping_amount))
    UNION ALL
    SELECT 'store_shipping', list((channel = 'store') <= (shipping_amount = 0))
    FROM bronze_orders WHERE NOT isnan(shipping_amount)
    UNION ALL
    SELECT 'delivery_only_completed', list(order_status = 'completed') FROM bronze_orders WHERE NOT isnan(delivery_days)
    UNION ALL
    SELECT 'installments_only_card', list((installments > 1) <= (payment_method = 'credit_card')) FROM bronze_payments
    UNION ALL
    SELECT 'unpaid_is_zero', list((payment_status IN ('failed', 'pending')) <= (amount_paid = 0))
    FROM bronze_payments WHERE NOT isnan(amount_paid)
    UNION ALL
    SELECT 'link_only_purchase', list(event_type IN ('purchase', 'checkout_started'))
    FROM bronze_events WHERE order_id IS NOT NULL
)
SELECT rule, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS failed_rows,
    if(failed_rows = 0, 'PASS', 'FAIL') AS status
FROM verdicts LEFT JOIN unnest(kept) AS found (holds) ON true
GROUP BY rule
