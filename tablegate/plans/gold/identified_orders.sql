-- The first row in the log of each non-null order id.
FROM bronze_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
