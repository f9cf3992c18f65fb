WITH lines AS (
    SELECT *, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS line_no FROM order_documents
)
SELECT order_id, CAST(line_no AS INT) AS line_no, order_date, customer.customer_id, customer.country,
       employee.last_name AS employee_last_name, line.product.product_id, line.product.product_name,
       line.product.category_name, line.unit_price, line.quantity, line.discount,
       CAST(line.unit_price * line.quantity * (1 - line.discount) AS DECIMAL(38, 4)) AS line_sales
FROM lines
WHERE order_id NOT IN (
    SELECT order_id FROM lines WHERE line.unit_price IS NULL OR line.quantity IS NULL OR line.discount IS NULL)
