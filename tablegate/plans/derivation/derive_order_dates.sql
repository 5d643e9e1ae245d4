SELECT ingest_seq, order_id,
    CASE WHEN delivery_days = floor(delivery_days)
        AND delivery_days BETWEEN DATE '0001-01-01' - order_date AND DATE '9999-12-31' - order_date
        THEN order_date + try_cast(delivery_days AS INT) END AS delivery_date,
    order_date + 2 AS payment_deadline, month(order_date)::INT AS order_month, dayofyear(order_date)::INT AS day_of_year
FROM bronze_orders
