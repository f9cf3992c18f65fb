-- The order lines whose product, order and customer exist, as flat rows.
SELECT d.order_id, d.product_id, d.unit_price, d.quantity, d.discount,
       CAST(d.unit_price * d.quantity * (1 - d.discount) AS DECIMAL(38, 4)) AS line_sales,
       h.order_date, h.employee_id AS handler_id, c.customer_id, c.company_name, c.contact_name, c.country,
       e.employee_id, e.first_name, e.last_name, e.title,
       p.product_name, p.category_id AS listed_category_id, g.category_id, g.category_name
FROM order_details d
JOIN order_headers h ON h.order_id = d.order_id
JOIN customer_accounts c ON c.customer_id = h.customer_id
JOIN products p ON p.product_id = d.product_id
LEFT JOIN employees e ON e.employee_id = h.employee_id
LEFT JOIN categories g ON g.category_id = p.category_id
