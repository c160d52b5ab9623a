-- Live, complete payments in the shape of the source table.
SELECT * FROM (
    SELECT payment_id AS id, order_id, payment_method, status, amount, created_at, updated_at
    FROM {{current_payments}} WHERE NOT is_deleted
)
WHERE COLUMNS(*) IS NOT NULL
