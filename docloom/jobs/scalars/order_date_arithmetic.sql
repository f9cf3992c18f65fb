SELECT order_id, CAST(CAST(shipped_date AS DATE) - ordered_on AS INT) AS day_boundaries,
       CAST(date_diff('month', order_date, shipped_date) AS INT) AS month_boundaries,
       elapsed // 86400000000 AS whole_days, elapsed // 3600000000 AS whole_hours,
       CAST(DATE '2025-01-01' - ordered_on AS INT) AS age_days, required_date - INTERVAL 36 HOUR AS reminder_at,
       CAST(ordered_on + INTERVAL 1 MONTH AS DATE) AS payment_due, last_day(payment_due) AS next_month_end,
       ordered_on + CAST(8 - isodow(ordered_on) AS INT) AS next_monday
FROM (
    SELECT *, CAST(order_date AS DATE) AS ordered_on, epoch_us(shipped_date) - epoch_us(order_date) AS elapsed
    FROM order_headers
)
