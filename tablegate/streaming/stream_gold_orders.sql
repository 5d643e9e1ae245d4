FROM {{repair_orders}}
