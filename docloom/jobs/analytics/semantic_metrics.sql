SELECT c.country, g.category_name, e.title, sum(d.unit_price * d.quantity * (1 - d.discount)) AS total_revenue,
       count(DISTINCT h.order_id) AS order_count,
       CAST(total_revenue AS DOUBLE) / nullif(order_count, 0) AS average_order_value
FROM order_details d
LEFT JOIN order_headers h ON h.order_id = d.order_id
LEFT JOIN customer_accounts c ON c.customer_id = h.customer_id
LEFT JOIN employees e ON e.employee_id = h.employee_id
LEFT JOIN products p ON p.product_id = d.product_id
LEFT JOIN categories g ON g.category_id = p.category_id
GROUP BY c.country, g.category_name, e.title
