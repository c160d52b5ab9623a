SELECT year, month, payment_method, count(*) AS attempts,
       count(*) FILTER (status = 'successful') AS successes,
       count(*) FILTER (status = 'failed') AS failures,
       successes / attempts AS success_rate,
       coalesce(sum(amount) FILTER (status = 'successful'), 0) AS successful_amount
FROM {{current_payments}}
LEFT JOIN {{calendar_days}} ON day_start <= created_at AND created_at < day_end
WHERE NOT is_deleted
GROUP BY year, month, payment_method
