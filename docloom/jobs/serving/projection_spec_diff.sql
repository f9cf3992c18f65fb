-- From the sync's documents to the order-line documents: nulls stay null, ids aren't trimmed, sales aren't rounded.
WITH lines AS {{served_lines}},
shared AS (FROM lines WHERE employee_id IS NOT NULL AND category_id IS NOT NULL),
changes(field_path, change_kind, impact, documents) AS (
    SELECT '*', 'added', 'additive', count(*) FROM lines WHERE employee_id IS NULL OR category_id IS NULL
    UNION ALL SELECT '*', 'removed', 'breaking', 0
    UNION ALL SELECT 'id', 'recomputed', 'reload', count(*) FROM shared
    UNION ALL SELECT 'orderId', 'retyped', 'breaking', 0
    UNION ALL SELECT 'orderDate', 'retyped', 'breaking', count(*) FROM shared
    UNION ALL SELECT 'customer.customerId', 'recomputed', 'reload', count(*) FROM shared
              WHERE regexp_matches(customer_id, '^[\t-\r\x85\pZ]|[\t-\r\x85\pZ]$')
    UNION ALL SELECT 'customer.companyName', 'recomputed', 'reload', count(*) - count(company_name) FROM shared
    UNION ALL SELECT 'customer.contactName', 'recomputed', 'reload', count(*) - count(contact_name) FROM shared
    UNION ALL SELECT 'customer.country', 'recomputed', 'reload', count(*) - count(country) FROM shared
    UNION ALL SELECT 'employee.firstName', 'recomputed', 'reload', count(*) - count(first_name) FROM shared
    UNION ALL SELECT 'employee.lastName', 'recomputed', 'reload', count(*) - count(last_name) FROM shared
    UNION ALL SELECT 'employee.title', 'recomputed', 'reload', count(*) - count(title) FROM shared
    UNION ALL SELECT 'product.productId', 'redescribed', 'metadata', 0
    UNION ALL SELECT 'product.productName', 'recomputed', 'reload', count(*) - count(product_name) FROM shared
    UNION ALL SELECT 'product.categoryName', 'recomputed', 'reload', count(*) - count(category_name) FROM shared
    UNION ALL SELECT 'unitPrice', 'retyped', 'lossy', 0
    UNION ALL SELECT 'quantity', 'redescribed', 'metadata', 0
    UNION ALL SELECT 'discount', 'retyped', 'lossy', 0
    -- The index holds a double either way, so a change counts only if a double can show it.
    UNION ALL SELECT 'lineSales', 'retyped', 'lossy', count(*) FROM shared
              WHERE line_sales::VARCHAR::DOUBLE <> round(line_sales, 2)::VARCHAR::DOUBLE
)
FROM changes
