-- The surrogate keys that each fact looked up for itself.
SELECT relation, fact_id, coalesce(string_agg(DISTINCT sk, ',' ORDER BY sk), '') AS keys
FROM (
    SELECT 'fct_orders' AS relation, order_id AS fact_id, customer_sk AS sk FROM {{fct_orders}}
    UNION ALL SELECT 'fct_order_items', order_item_id, product_sk FROM {{fct_order_items}}
    UNION ALL SELECT 'fct_payments', payment_id, customer_sk FROM {{fct_payments}}
)
GROUP BY ALL
