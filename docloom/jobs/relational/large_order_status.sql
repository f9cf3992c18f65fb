SELECT order_id, company_name, sum(unit_price * quantity * (1 - discount)) AS subtotal,
       CASE status_code WHEN 1 THEN 'In process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
            WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' ELSE '** Invalid **' END AS status_text
FROM order_headers JOIN customer_accounts USING (customer_id) JOIN order_details USING (order_id)
WHERE year(order_date) = 2024
GROUP BY order_id, company_name, status_code
HAVING subtotal > 2500
