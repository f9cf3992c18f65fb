WITH versions AS (
    SELECT * EXCLUDE (row_image), row_image.*, (commit_no, op = 'd', change_id) AS version
    FROM change_log WHERE op IN ('c', 'u', 'd') AND commit_no > 5000000000
    UNION ALL BY NAME SELECT 'order_headers' AS source_table, 'c' AS op, * FROM order_headers
    UNION ALL BY NAME SELECT 'customer_accounts' AS source_table, 'c' AS op, * FROM customer_accounts
    UNION ALL BY NAME SELECT 'products' AS source_table, 'c' AS op, * FROM products
    UNION ALL BY NAME SELECT 'employees' AS source_table, 'c' AS op, * FROM employees
    UNION ALL BY NAME SELECT 'categories' AS source_table, 'c' AS op, * FROM categories
), final_orders AS (
    FROM versions WHERE source_table = 'order_headers'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC NULLS LAST) = 1 AND op <> 'd'
), buyers AS (
    SELECT h.order_id, struct_pack(v.customer_id, v.company_name, v.contact_name, v.country) AS customer
    FROM final_orders h JOIN versions v ON v.source_table = 'customer_accounts' AND v.customer_id = h.customer_id
    WHERE v.committed_at IS NULL OR v.committed_at <= h.order_date
    QUALIFY row_number() OVER (PARTITION BY h.order_id ORDER BY v.version DESC NULLS LAST) = 1 AND v.op <> 'd'
), handlers AS (
    SELECT h.order_id, struct_pack(v.employee_id, v.first_name, v.last_name, v.title) AS employee
    FROM final_orders h JOIN versions v ON v.source_table = 'employees' AND v.employee_id = h.employee_id
    WHERE v.committed_at IS NULL OR v.committed_at <= h.order_date
    QUALIFY row_number() OVER (PARTITION BY h.order_id ORDER BY v.version DESC NULLS LAST) = 1 AND v.op <> 'd'
), lines AS (
    SELECT d.*, d.order_id || ':' || d.product_id AS id, h.order_date
    FROM {{cdc_snapshot_cutover}} d JOIN final_orders h ON h.order_id = d.order_id
), goods AS (
    SELECT l.id, l.order_date, v.product_id, v.product_name, v.category_id
    FROM lines l JOIN versions v ON v.source_table = 'products' AND v.product_id = l.product_id
    WHERE v.committed_at IS NULL OR v.committed_at <= l.order_date
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY v.version DESC NULLS LAST) = 1 AND v.op <> 'd'
), kinds AS (
    SELECT p.id, v.category_name
    FROM goods p JOIN versions v ON v.source_table = 'categories' AND v.category_id = p.category_id
    WHERE v.committed_at IS NULL OR v.committed_at <= p.order_date
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY v.version DESC NULLS LAST) = 1 AND v.op <> 'd'
)
SELECT l.id, l.order_date, customer, employee,
       CASE WHEN p.id IS NOT NULL THEN struct_pack(p.product_id, p.product_name, g.category_name) END AS product,
       CAST(l.unit_price * l.quantity * (1 - l.discount) AS DECIMAL(38, 4)) AS line_sales
FROM lines l
LEFT JOIN buyers USING (order_id)
LEFT JOIN handlers USING (order_id)
LEFT JOIN goods p ON p.id = l.id
LEFT JOIN kinds g ON g.id = l.id
