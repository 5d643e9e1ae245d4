-- Every business value of the raw layer.
WITH layer_customers AS (FROM bronze_customers), layer_products AS (FROM bronze_products),
    layer_orders AS (FROM bronze_orders), layer_payments AS (FROM bronze_payments), layer_events AS (FROM bronze_events)
FROM {{layer_cells}}
