SELECT * FROM {{dim_customers over complete_log}}
