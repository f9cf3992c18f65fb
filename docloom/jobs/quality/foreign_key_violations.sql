WITH orphans(table_name, column_name, missing_value) AS (
    SELECT 'order_headers', 'customer_id', customer_id
    FROM order_headers ANTI JOIN customer_accounts USING (customer_id)
    UNION ALL SELECT 'order_headers', 'employee_id', employee_id
    FROM order_headers ANTI JOIN employees USING (employee_id)
    UNION ALL SELECT 'order_details', 'order_id', order_id FROM order_details ANTI JOIN order_headers USING (order_id)
    UNION ALL SELECT 'order_details', 'product_id', product_id FROM order_details ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'products', 'category_id', category_id FROM products ANTI JOIN categories USING (category_id)
    UNION ALL SELECT 'employees', 'reports_to', reports_to FROM employees
              WHERE reports_to NOT IN (SELECT employee_id FROM employees)
    UNION ALL SELECT 'categories', 'parent_category_id', parent_category_id FROM categories
              WHERE parent_category_id NOT IN (SELECT category_id FROM categories)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
