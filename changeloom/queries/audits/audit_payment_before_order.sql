SELECT * FROM (
    SELECT id AS payment_id, order_id, created_at AS payment_created_at,
           (SELECT o.created_at FROM src_orders AS o WHERE o.id = order_id) AS order_created_at
    FROM src_payments
)
WHERE payment_created_at < order_created_at
