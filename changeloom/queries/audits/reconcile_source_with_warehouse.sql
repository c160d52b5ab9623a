WITH pairs AS (
    SELECT 'customers' AS entity, coalesce(id, customer_id) AS entity_id,
           id, customer_id AS key_id, is_deleted, to_json(s) AS exported, to_json(w) AS rebuilt
    FROM src_customers AS s
    FULL JOIN {{current_customers over complete_log}} AS w ON id = customer_id
    UNION ALL
    SELECT 'products', coalesce(id, product_id), id, product_id, is_deleted,
           to_json(s), to_json(w)
    FROM src_products AS s
    FULL JOIN {{current_products over complete_log}} AS w ON id = product_id
    UNION ALL
    SELECT 'orders', coalesce(id, order_id), id, order_id, is_deleted,
           to_json(s), to_json(w)
    FROM src_orders AS s
    FULL JOIN {{current_orders over complete_log}} AS w ON id = order_id
    UNION ALL
    SELECT 'order_items', coalesce(id, order_item_id), id, order_item_id, is_deleted,
           to_json(s), to_json(w)
    FROM src_order_items AS s
    FULL JOIN {{current_order_items over complete_log}} AS w ON id = order_item_id
    UNION ALL
    SELECT 'payments', coalesce(id, payment_id), id, payment_id, is_deleted,
           to_json(s), to_json(w)
    FROM src_payments AS s
    FULL JOIN {{current_payments over complete_log}} AS w ON id = payment_id
),
judged AS (
    SELECT *,
           list_sort(list_filter(
               json_keys(exported),
               lambda name: name != 'id' AND (exported ->> name) IS DISTINCT FROM (rebuilt ->> name)
           )) AS differing,
           CASE WHEN key_id IS NULL THEN 'missing_in_warehouse'
                WHEN id IS NOT NULL AND is_deleted THEN 'deleted_in_warehouse'
                WHEN id IS NULL AND is_deleted IS NOT TRUE THEN 'missing_in_source'
                WHEN id IS NOT NULL AND len(differing) > 0 THEN 'different'
           END AS problem
    FROM pairs
)
SELECT entity, entity_id, problem,
       if(problem = 'different', array_to_string(differing, ','), NULL) AS differing_columns
FROM judged
WHERE entity_id IS NOT NULL AND problem IS NOT NULL
