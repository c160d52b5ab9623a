-- The number of rows that each business audit reports.
SELECT 'audit_items_per_order' AS audit, count(*) AS violations FROM {{audit_items_per_order}}
UNION ALL SELECT 'audit_order_totals', count(*) FROM {{audit_order_totals}}
UNION ALL SELECT 'audit_payment_attempts', count(*) FROM {{audit_payment_attempts}}
UNION ALL SELECT 'audit_repeated_methods', count(*) FROM {{audit_repeated_methods}}
UNION ALL SELECT 'audit_last_payment', count(*) FROM {{audit_last_payment}}
UNION ALL SELECT 'audit_paid_amounts', count(*) FROM {{audit_paid_amounts}}
UNION ALL SELECT 'audit_timestamps', count(*) FROM {{audit_timestamps}}
UNION ALL SELECT 'audit_orders_per_customer', count(*) FROM {{audit_orders_per_customer}}
UNION ALL SELECT 'audit_order_before_customer', count(*) FROM {{audit_order_before_customer}}
UNION ALL SELECT 'audit_order_before_product', count(*) FROM {{audit_order_before_product}}
UNION ALL SELECT 'audit_payment_before_order', count(*) FROM {{audit_payment_before_order}}
