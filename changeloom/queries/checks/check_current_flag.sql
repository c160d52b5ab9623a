SELECT * FROM (
    SELECT 'dim_customers' AS relation, customer_id AS entity_id, customer_sk AS version_sk,
           valid_from, valid_to, is_current
    FROM stored_dim_customers
    UNION ALL
    SELECT 'dim_products', product_id, product_sk, valid_from, valid_to, is_current
    FROM stored_dim_products
)
WHERE is_current = (valid_to IS NOT NULL)
