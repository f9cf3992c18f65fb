SELECT window_name, count(order_date) AS doc_count, min(order_date) AS first_date, max(order_date) AS last_date
FROM (VALUES
    ('today', '2024-12-18', '2024-12-18 15:30:00'),
    ('last_36_hours', '2024-12-17 03:30:00', '2024-12-18 15:30:00'),
    ('last_30_days', '2024-11-18', '2024-12-18 23:59:59.999999'),
    ('this_week', '2024-12-16', '2024-12-18 15:30:00'),
    ('this_year', '2024-01-01', '2024-12-18 15:30:00'),
    ('last_month', '2024-11-01', '2024-11-30 23:59:59.999999'),
    ('anchored', '2024-01-31', '2024-02-28 23:59:59.999999')
) AS windows(window_name, first_moment, last_moment)
LEFT JOIN order_documents ON order_date BETWEEN CAST(first_moment AS TIMESTAMP) AND CAST(last_moment AS TIMESTAMP)
GROUP BY window_name
