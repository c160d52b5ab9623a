SELECT order_id, sum(uses)::BIGINT AS attempts, count(*) AS distinct_methods
FROM (SELECT order_id, payment_method, count(*) AS uses FROM src_payments GROUP BY ALL)
GROUP BY ALL
HAVING max(uses) > 1
