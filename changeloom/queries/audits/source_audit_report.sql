SELECT *, violations = 0 AS passed
FROM (
    SELECT * FROM {{business_violations}}
    UNION ALL SELECT 'audit_row_counts', count(*) FROM {{audit_row_counts}} WHERE NOT passed
    UNION ALL SELECT 'item_values', count(DISTINCT id) FROM {{check_value_ranges}}
    WHERE relation = 'src_order_items'
    UNION ALL SELECT 'order_status', count(*) FROM src_orders
    WHERE status NOT IN ('new', 'paid', 'processing', 'shipped', 'delivered', 'cancelled')
    UNION ALL SELECT 'payment_status', count(*) FROM src_payments
    WHERE status NOT IN ('pending', 'failed', 'successful')
)
