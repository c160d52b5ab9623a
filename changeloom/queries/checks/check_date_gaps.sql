SELECT series, date,
       lead(date) OVER (PARTITION BY series ORDER BY date) AS next_date,
       (next_date - date - 1)::INTEGER AS missing_days
FROM (
    SELECT 'dim_date' AS series, date FROM {{calendar_days}}
    UNION
    SELECT 'order_dates', make_timestamp(epoch_us(created_at))::DATE FROM {{current_orders}}
)
QUALIFY missing_days > 0
