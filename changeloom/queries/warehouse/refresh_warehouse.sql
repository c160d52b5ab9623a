SELECT * FROM {{fct_order_items over drained_log}}
