SELECT o.ingest_seq, order_id, customer_segment, if(isnan(unit_price), NULL, unit_price) AS catalog_price,
    c.customer_id IS NOT NULL AS customer_found, p.product_id IS NOT NULL AS product_found
FROM bronze_orders o
LEFT JOIN {{first_customers}} c ON c.customer_id = o.customer_id
LEFT JOIN {{first_products}} p ON p.product_id = o.product_id
