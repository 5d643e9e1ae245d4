-- The first row in the log of each non-null product id.
FROM bronze_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingest_seq) = 1
