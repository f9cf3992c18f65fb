WITH lines AS (
    SELECT d.order_id,
           list(struct_pack(
               product := CASE WHEN p.product_id IS NOT NULL
                               THEN struct_pack(p.product_id, p.product_name, g.category_name) END,
               d.unit_price, d.quantity, d.discount) ORDER BY d.product_id) AS order_lines
    FROM order_details d
    LEFT JOIN products p ON p.product_id = d.product_id
    LEFT JOIN categories g ON g.category_id = p.category_id
    GROUP BY d.order_id
), fresh AS (
    SELECT h.order_id, h.order_date,
           CASE WHEN c.customer_id IS NOT NULL
                THEN struct_pack(c.customer_id, c.company_name, c.contact_name, c.country) END AS customer,
           CASE WHEN e.employee_id IS NOT NULL
                THEN struct_pack(e.employee_id, e.first_name, e.last_name, e.title) END AS employee,
           coalesce(l.order_lines, []) AS order_lines
    FROM order_headers h
    LEFT JOIN customer_accounts c ON c.customer_id = h.customer_id
    LEFT JOIN employees e ON e.employee_id = h.employee_id
    LEFT JOIN lines l ON l.order_id = h.order_id
), compared AS (
    SELECT coalesce(f.order_id, i.order_id) AS order_id, f, i,
           CASE WHEN f.order_id IS NULL THEN 'deleted'
                WHEN i.order_id IS NULL THEN 'added'
                WHEN f.order_date IS NOT DISTINCT FROM i.order_date
                 AND f.customer IS NOT DISTINCT FROM i.customer
                 AND f.employee IS NOT DISTINCT FROM i.employee
                 AND list_sort(f.order_lines) IS NOT DISTINCT FROM list_sort(i.order_lines) THEN 'kept'
                ELSE 'rewritten' END AS outcome
    FROM fresh f FULL JOIN order_documents i ON i.order_id = f.order_id
    WHERE i.order_id IS NOT NULL OR year(f.order_date) = 2024
)
SELECT order_id, outcome, f.order_date, f.customer, f.employee,
       CASE WHEN outcome = 'kept' THEN i.order_lines ELSE f.order_lines END AS order_lines,
       CASE WHEN outcome <> 'deleted' THEN i.total_amount END AS total_amount
FROM compared
