-- Live, complete customers in the shape of the source table.
SELECT * FROM (
    SELECT customer_id AS id, email, first_name, last_name, created_at, updated_at
    FROM {{current_customers}} WHERE NOT is_deleted
)
WHERE COLUMNS(*) IS NOT NULL
