WITH RECURSIVE versions AS (
    SELECT DISTINCT order_id, customer_id, product_id, order_date,
        if(isnan(order_amount), NULL, order_amount) AS amount FROM bronze_orders
),
links AS (
    SELECT DISTINCT a.order_id AS near, b.order_id AS far
    FROM versions a JOIN versions b USING (customer_id, product_id, order_date, amount)
    WHERE a.order_id <> b.order_id
),
reachable (order_id, member) AS (
    SELECT near, near FROM links
    UNION SELECT order_id, far FROM reachable JOIN links ON near = member
)
SELECT order_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY order_id
