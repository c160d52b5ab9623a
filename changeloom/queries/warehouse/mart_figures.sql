-- Totals of the log and of the marts built from it.
SELECT (SELECT count(*) FROM cdc_events) AS log_rows,
       (SELECT count(*) FROM {{event_arrivals}} WHERE NOT arrived) AS missing_events,
       (SELECT count(*) FROM {{dim_customers}}) AS customer_versions,
       (SELECT count(*) FROM {{dim_products}}) AS product_versions,
       (SELECT count(*) FROM {{fct_orders}}) AS order_rows,
       (SELECT coalesce(sum(line_amount), 0) FROM {{fct_order_items}}) AS line_amount,
       coalesce(sum(successful_amount), 0) AS successful_amount,
       count(*) FILTER (is_deleted) AS deleted_payments
FROM {{fct_payments}}
