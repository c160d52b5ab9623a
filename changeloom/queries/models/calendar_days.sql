-- The days of the default calendar, each with the instants at which it begins and ends.
SELECT date, strftime(date, '%Y%m%d')::INTEGER AS date_sk,
       year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       isodow(date) AS day_of_week, isodow(date) > 5 AS is_weekend,
       to_timestamp(epoch(date)) AS day_start, to_timestamp(epoch(date + 1)) AS day_end
FROM (
    SELECT DATE '2020-01-01' + range::INTEGER AS date
    FROM range(DATE '2036-01-01' - DATE '2020-01-01')
)
