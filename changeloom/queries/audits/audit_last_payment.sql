SELECT order_id, id AS payment_id, status, created_at
FROM src_payments AS p
WHERE status != 'successful' AND NOT EXISTS (
    FROM src_payments AS later
    WHERE later.order_id = p.order_id AND (later.created_at, later.id) > (p.created_at, p.id)
)
