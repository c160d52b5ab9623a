-- Live, complete products in the shape of the source table.
SELECT * FROM (
    SELECT product_id AS id, name, category, price, created_at, updated_at
    FROM {{current_products}} WHERE NOT is_deleted
)
WHERE COLUMNS(*) IS NOT NULL
