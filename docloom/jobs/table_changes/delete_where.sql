SELECT order_id, customer_id, order_date, status_code
FROM order_headers
WHERE (order_date < TIMESTAMP '2024-01-01'
       AND (status_code IN (4, 6) OR order_id NOT IN (SELECT order_id FROM order_details))) IS NOT TRUE
