SELECT relation, column_name, value AS repeated_value, count(value) AS occurrences
FROM (
    SELECT relation, column_name, value FROM {{tested_values}} WHERE rule = 'unique'
    UNION ALL
    SELECT 'current_customers', 'email', email FROM {{current_customers}} WHERE NOT is_deleted
    UNION ALL
    SELECT 'current_order_items', 'order_id,product_id', order_id || ',' || product_id
    FROM {{current_order_items}} WHERE NOT is_deleted
)
GROUP BY ALL
HAVING occurrences > 1
