SELECT * FROM (
    SELECT id AS order_id,
           (SELECT count(*) FROM src_payments AS p WHERE p.order_id = o.id) AS attempts
    FROM src_orders AS o
)
WHERE attempts NOT IN (1, 2, 3)
