WITH entered AS (
    SELECT round(coalesce(sum(unit_price * quantity * (1 - discount)), 0), 2) AS sales
    FROM order_details SEMI JOIN order_headers USING (order_id)
), projected AS (SELECT count(*) AS lines, round(coalesce(sum(line_sales), 0), 2) AS sales FROM {{served_lines}}),
figures(check_name, figure) AS (
    SELECT 'customers_count', count(*) FROM customer_accounts
    UNION ALL SELECT 'orders_count', count(*) FROM order_headers
    UNION ALL SELECT 'order_details_count', count(*) FROM order_details
    UNION ALL SELECT 'products_count', count(*) FROM products
    UNION ALL SELECT 'categories_count', count(*) FROM categories
    UNION ALL SELECT 'employees_count', count(*) FROM employees
    UNION ALL SELECT 'total_line_sales', sales FROM entered
    UNION ALL SELECT 'projected_count', lines FROM projected
    UNION ALL SELECT 'projected_line_sales', sales FROM projected
    UNION ALL SELECT 'line_sales_gap', (SELECT sales FROM entered) - sales FROM projected
)
SELECT check_name, CAST(figure AS DECIMAL(38, 2)) AS number_value, NULL AS time_value FROM figures
UNION ALL SELECT 'min_order_date', NULL, min(order_date) FROM order_headers
UNION ALL SELECT 'max_order_date', NULL, max(order_date) FROM order_headers
