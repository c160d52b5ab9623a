SELECT * FROM (
    SELECT id AS customer_id,
           (SELECT count(*) FROM src_orders AS o WHERE o.customer_id = c.id) AS order_count
    FROM src_customers AS c
)
WHERE order_count = 0 OR order_count > 10
