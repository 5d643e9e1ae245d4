-- Every business value of the repaired layer.
WITH layer_customers AS (SELECT *, NULL AS ingested_at FROM {{repair_customers}}),
    layer_products AS {{repair_products}}, layer_orders AS {{repair_orders}},
    layer_payments AS {{repair_payments}}, layer_events AS {{repair_events}}
FROM {{layer_cells}}
