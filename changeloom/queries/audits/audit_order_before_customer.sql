SELECT * FROM (
    SELECT id AS order_id, customer_id, created_at AS order_created_at,
           (SELECT c.created_at FROM src_customers AS c WHERE c.id = customer_id)
               AS customer_created_at
    FROM src_orders
)
WHERE order_created_at < customer_created_at
