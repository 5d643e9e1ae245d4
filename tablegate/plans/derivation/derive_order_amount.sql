-- The amount is worked out in whole millionths of a cent.
WITH typed AS (
    SELECT ingest_seq, order_id, quantity,
        try_cast(unit_price_at_order::VARCHAR AS DECIMAL(18, 2))::DECIMAL(30, 2) AS price,
        try_cast(discount_rate::VARCHAR AS DECIMAL(8, 6))::DECIMAL(30, 6) AS discount,
        try_cast(if(channel = 'store', 0, shipping_amount)::VARCHAR AS DECIMAL(18, 2)) AS shipping_due,
        try_cast(order_amount::VARCHAR AS DECIMAL(18, 2))::DECIMAL(30, 2) AS charged
    FROM bronze_orders
),
exact AS (
    SELECT *, quantity * (price * 100)::HUGEINT * (1000000 - (discount * 1000000)::HUGEINT)
            + (shipping_due::DECIMAL(30, 2) * 100)::HUGEINT * 1000000 AS millionths,
        abs(millionths) // 1000000 AS whole, abs(millionths) % 1000000 AS rest,
        sign(millionths) * (whole + (rest > 500000 OR (rest = 500000 AND whole % 2 = 1))::INT) AS cents
    FROM typed
)
SELECT ingest_seq, order_id, shipping_due,
    (try_cast(cents AS DECIMAL(18, 0))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2) AS net_amount,
    try_cast(charged - net_amount AS DECIMAL(18, 2)) AS amount_gap
FROM exact
