WITH tested(dataset, entity, id, content) AS (
    SELECT 'source', 'customers', id, to_json(t) FROM src_customers AS t
    UNION ALL SELECT 'source', 'products', id, to_json(t) FROM src_products AS t
    UNION ALL SELECT 'source', 'orders', id, to_json(t) FROM src_orders AS t
    UNION ALL SELECT 'source', 'order_items', id, to_json(t) FROM src_order_items AS t
    UNION ALL SELECT 'source', 'payments', id, to_json(t) FROM src_payments AS t
    UNION ALL SELECT 'warehouse', 'customers', customer_id, to_json(t)
              FROM {{current_customers}} AS t WHERE NOT is_deleted
    UNION ALL SELECT 'warehouse', 'products', product_id, to_json(t)
              FROM {{current_products}} AS t WHERE NOT is_deleted
    UNION ALL SELECT 'warehouse', 'orders', order_id, to_json(t)
              FROM {{current_orders}} AS t WHERE NOT is_deleted
    UNION ALL SELECT 'warehouse', 'order_items', order_item_id, to_json(t)
              FROM {{current_order_items}} AS t WHERE NOT is_deleted
    UNION ALL SELECT 'warehouse', 'payments', payment_id, to_json(t)
              FROM {{current_payments}} AS t WHERE NOT is_deleted
),
constraints(entity, rule, column_name) AS (
    SELECT entity, 'not_null', field_name
    FROM {{source_fields}} JOIN {{shop_topics}} USING (kafka_topic)
    UNION ALL SELECT entity, 'unique', 'id' FROM {{shop_topics}}
    UNION ALL VALUES ('customers', 'unique', 'email'), ('order_items', 'unique', 'order_id,product_id')
),
per_value AS (
    SELECT dataset, entity, rule, column_name,
           CASE column_name
               WHEN 'id' THEN id::VARCHAR
               WHEN 'order_id,product_id'
                   THEN (content ->> 'order_id') || ',' || (content ->> 'product_id')
               ELSE content ->> column_name
           END AS tested_value,
           count(content) AS times
    FROM (SELECT *, unnest(['source', 'warehouse']) AS dataset FROM constraints)
    LEFT JOIN tested USING (dataset, entity)
    GROUP BY ALL
)
SELECT dataset, entity, rule, column_name,
       sum(times)::BIGINT AS checked_rows,
       sum(CASE WHEN tested_value IS NULL THEN if(rule = 'not_null', times, 0)
                ELSE if(rule = 'unique' AND times > 1, 1, 0)
           END)::BIGINT AS violations,
       violations = 0 AS passed
FROM per_value
GROUP BY dataset, entity, rule, column_name
