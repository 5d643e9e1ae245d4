WITH dim_customer AS {{first_customers}},
fact_payment AS (
    FROM bronze_payments WHERE payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingest_seq) = 1
),
fact_event AS (
    FROM (
        FROM bronze_events WHERE event_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq) = 1
    ) SEMI JOIN dim_customer USING (customer_id)
)
SELECT order_id, order_date, customer_id, product_id, try_cast(order_amount::VARCHAR AS DECIMAL(18, 2)) AS order_amount,
    customer_segment, department,
    (SELECT count(*) FROM fact_payment f WHERE f.order_id = o.order_id) AS payment_rows,
    (SELECT count(*) FROM fact_event f WHERE f.order_id = o.order_id) AS event_rows
FROM {{identified_orders}} o JOIN dim_customer USING (customer_id) JOIN {{first_products}} USING (product_id)
