-- Every raw order row: whether it is the first of its id, null being one id, and whether its customer is known.
SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1 AS is_first,
    EXISTS (FROM bronze_customers c WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id) AS has_customer
FROM bronze_orders o
