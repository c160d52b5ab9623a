-- Live, complete orders in the shape of the source table.
SELECT * FROM (
    SELECT order_id AS id, customer_id, status, total_amount, created_at, updated_at
    FROM {{current_orders}} WHERE NOT is_deleted
)
WHERE COLUMNS(*) IS NOT NULL
