-- A correction becomes its id's state, unless that state comes from an event without a position.
WITH earlier(entity, entity_id, was_deleted, earlier_lsn, earlier_amount) AS (
    SELECT 'customers', customer_id, is_deleted, source_lsn, NULL
    FROM {{current_customers over complete_log}}
    UNION ALL SELECT 'products', product_id, is_deleted, source_lsn, price
              FROM {{current_products over complete_log}}
    UNION ALL SELECT 'orders', order_id, is_deleted, source_lsn, total_amount
              FROM {{current_orders over complete_log}}
    UNION ALL SELECT 'order_items', order_item_id, is_deleted, source_lsn, unit_price
              FROM {{current_order_items over complete_log}}
    UNION ALL SELECT 'payments', payment_id, is_deleted, source_lsn, amount
              FROM {{current_payments over complete_log}}
),
exported(entity, entity_id, exported_amount) AS (
    SELECT 'products', id, price FROM src_products
    UNION ALL SELECT 'orders', id, total_amount FROM src_orders
    UNION ALL SELECT 'order_items', id, unit_price FROM src_order_items
    UNION ALL SELECT 'payments', id, amount FROM src_payments
),
corrected AS (
    SELECT *,
           CASE problem WHEN 'different' THEN 'u' WHEN 'missing_in_source' THEN 'd' ELSE 'c' END AS op,
           problem = 'missing_in_warehouse' OR earlier_lsn IS NOT NULL AS repaired
    FROM {{reconcile_source_with_warehouse}}
    LEFT JOIN earlier USING (entity, entity_id)
    LEFT JOIN exported USING (entity, entity_id)
)
SELECT entity, entity_id, problem, op,
       if(repaired, op = 'd', was_deleted) AS is_deleted,
       if(repaired, (SELECT coalesce(max(source_lsn), 0) + 1 FROM {{complete_log}}), NULL) AS source_lsn,
       if(repaired AND op != 'd', exported_amount, earlier_amount) AS amount,
       repaired
FROM corrected
