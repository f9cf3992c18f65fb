SELECT order_id, product_id, company_name AS customer_name, c.city, first_name || ' ' || last_name AS salesperson,
       ship_city, order_date, freight, product_name,
       CAST(d.unit_price * quantity * (1 - discount) AS DECIMAL(38, 4)) AS extended_price
FROM order_details d
JOIN order_headers USING (order_id) JOIN customer_accounts c USING (customer_id)
JOIN employees USING (employee_id) JOIN products USING (product_id)
