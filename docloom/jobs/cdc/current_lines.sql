-- The live lines with a live order and customer after the whole log, as flat rows.
WITH winners AS (
    SELECT * EXCLUDE (row_image), row_image.*,
           CASE source_table
               WHEN 'order_headers' THEN CAST(order_id AS VARCHAR) WHEN 'customer_accounts' THEN customer_id
               WHEN 'products' THEN CAST(product_id AS VARCHAR) WHEN 'employees' THEN CAST(employee_id AS VARCHAR)
               WHEN 'categories' THEN CAST(category_id AS VARCHAR)
           END AS row_key
    FROM change_log
    WHERE op IN ('c', 'u', 'd') AND commit_no > 5000000000 AND row_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_table, row_key ORDER BY commit_no DESC, op = 'd' DESC, change_id DESC) = 1
), snapshot AS (
    SELECT 'order_headers' AS source_table, CAST(order_id AS VARCHAR) AS row_key, * FROM order_headers
    UNION ALL BY NAME SELECT 'customer_accounts' AS source_table, customer_id AS row_key, * FROM customer_accounts
    UNION ALL BY NAME SELECT 'products' AS source_table, CAST(product_id AS VARCHAR) AS row_key, * FROM products
    UNION ALL BY NAME SELECT 'employees' AS source_table, CAST(employee_id AS VARCHAR) AS row_key, * FROM employees
    UNION ALL BY NAME SELECT 'categories' AS source_table, CAST(category_id AS VARCHAR) AS row_key, * FROM categories
), live AS (
    FROM snapshot ANTI JOIN winners USING (source_table, row_key)
    UNION ALL BY NAME FROM winners WHERE op <> 'd'
)
SELECT d.order_id, d.product_id, d.quantity, d.unit_price * d.quantity * (1 - d.discount) AS line_sales, h.order_date,
       c.customer_id, c.company_name, c.contact_name, c.country, e.employee_id, e.first_name, e.last_name, e.title,
       p.product_id IS NOT NULL AS has_product, p.product_name, g.category_name
FROM {{cdc_snapshot_cutover}} d
JOIN live h ON h.source_table = 'order_headers' AND h.order_id = d.order_id
JOIN live c ON c.source_table = 'customer_accounts' AND c.customer_id = h.customer_id
LEFT JOIN live p ON p.source_table = 'products' AND p.product_id = d.product_id
LEFT JOIN live e ON e.source_table = 'employees' AND e.employee_id = h.employee_id
LEFT JOIN live g ON g.source_table = 'categories' AND g.category_id = p.category_id
