SELECT order_id, CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
       CAST(day(order_date) AS INT) AS order_day, CAST(hour(order_date) AS INT) AS order_hour,
       CAST(minute(order_date) AS INT) AS order_minute, CAST(second(order_date) AS INT) AS order_second,
       CAST(dayofweek(order_date) + 1 AS INT) AS day_of_week, CAST(dayofyear(order_date) AS INT) AS day_of_year,
       CAST(order_date AS DATE) AS order_on, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start,
       last_day(order_date) AS month_end, strftime(order_date, '%H:%M:%S') AS time_text,
       strftime(order_date, '%d/%m/%Y %H:%M') AS label, CAST(floor(epoch(order_date)) AS BIGINT) AS epoch_seconds,
       epoch_seconds / 86400 + 2440587.5 AS julian_day
FROM order_headers
