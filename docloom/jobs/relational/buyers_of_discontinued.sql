SELECT customer_id, company_name, country
FROM customer_accounts
WHERE customer_id IN (
    SELECT customer_id FROM order_headers
    WHERE year(order_date) = 2024 AND order_id IN (
        SELECT order_id FROM order_details
        WHERE product_id IN (SELECT product_id FROM products WHERE discontinued = '1')))
