WITH gold_orders AS {{repair_orders}},
both_layers AS (SELECT unnest(['bronze', 'gold']) AS layer),
all_orders AS (
    SELECT 'bronze' AS layer, order_id, customer_id, product_id FROM bronze_orders
    UNION ALL SELECT 'gold', order_id, customer_id, product_id FROM gold_orders
),
children (layer, relationship, id) AS (
    SELECT layer, 'orders.customer_id', customer_id FROM all_orders
    UNION ALL SELECT layer, 'orders.product_id', product_id FROM all_orders
    UNION ALL SELECT 'bronze', 'payments.order_id', order_id FROM bronze_payments
    UNION ALL SELECT 'gold', 'payments.order_id', order_id FROM {{repair_payments}}
    UNION ALL SELECT layer, 'events.customer_id', customer_id FROM bronze_events, both_layers
    UNION ALL SELECT layer, 'events.order_id', order_id FROM bronze_events, both_layers WHERE order_id IS NOT NULL
),
parents (layer, key_name, id) AS (
    SELECT layer, 'customer_id', customer_id FROM bronze_customers, both_layers
    UNION SELECT layer, 'product_id', product_id FROM bronze_products, both_layers
    UNION SELECT layer, 'order_id', order_id FROM all_orders
)
SELECT l.layer, r.relationship, count(c.layer) AS child_rows, count(key_name) AS matched_rows,
    matched_rows / nullif(child_rows, 0) AS coverage
FROM both_layers l
JOIN unnest(['orders.customer_id', 'orders.product_id', 'payments.order_id', 'events.customer_id', 'events.order_id'])
    AS r (relationship) ON true
LEFT JOIN children c ON c.layer = l.layer AND c.relationship = r.relationship
LEFT JOIN parents p
    ON p.layer = c.layer AND key_name = split_part(c.relationship, '.', 2) AND p.id IS NOT DISTINCT FROM c.id
GROUP BY l.layer, r.relationship
