SELECT date_sk, date, year, quarter(date)::INTEGER AS quarter, month, monthname(date) AS month_name,
       weekofyear(date)::INTEGER AS week, day(date)::INTEGER AS day_of_month,
       day_of_week::INTEGER AS day_of_week, is_weekend,
       count(created_at) AS order_count, coalesce(sum(total_amount), 0) AS ordered_amount
FROM {{calendar_days}}
LEFT JOIN (SELECT * FROM {{current_orders}} WHERE NOT is_deleted)
  ON day_start <= created_at AND created_at < day_end
GROUP BY ALL
