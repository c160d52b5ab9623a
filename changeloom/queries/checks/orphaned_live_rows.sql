WITH links(relation, column_name, parent) AS (
    VALUES ('current_orders', 'customer_id', 'current_customers'),
           ('current_order_items', 'order_id', 'current_orders'),
           ('current_order_items', 'product_id', 'current_products'),
           ('current_payments', 'order_id', 'current_orders')
),
states AS (SELECT *, (content ->> 'is_deleted')::BOOLEAN AS is_deleted FROM {{warehouse_rows}}),
children AS (
    SELECT links.*, entity_id AS child_id, (content ->> column_name)::BIGINT AS parent_id
    FROM states JOIN links USING (relation)
    WHERE NOT is_deleted
)
SELECT children.* EXCLUDE (parent), if(states.entity_id IS NULL, 'missing', 'deleted') AS problem
FROM children
LEFT JOIN states ON states.relation = parent AND states.entity_id = parent_id
WHERE child_id IS NOT NULL AND parent_id IS NOT NULL AND (states.entity_id IS NULL OR is_deleted)
