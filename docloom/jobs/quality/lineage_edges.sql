WITH filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM {{served_lines}})
    ON COLUMNS(*) INTO NAME counted VALUE filled_count)
SELECT source_table || '.' || counted AS source_column, target_field,
       CASE WHEN target_field IN ('id', 'lineSales') THEN 'Declared' ELSE 'Exact' END AS grade,
       (SELECT filled_count FROM filled WHERE counted = 'order_id') AS document_count, filled_count
FROM (VALUES
    ('order_headers', 'order_id', 'id'), ('products', 'product_id', 'id'),
    ('order_headers', 'order_id', 'orderId'), ('order_headers', 'order_date', 'orderDate'),
    ('customer_accounts', 'customer_id', 'customer.customerId'),
    ('customer_accounts', 'company_name', 'customer.companyName'),
    ('customer_accounts', 'contact_name', 'customer.contactName'),
    ('customer_accounts', 'country', 'customer.country'),
    ('employees', 'employee_id', 'employee.employeeId'), ('employees', 'first_name', 'employee.firstName'),
    ('employees', 'last_name', 'employee.lastName'), ('employees', 'title', 'employee.title'),
    ('products', 'product_id', 'product.productId'), ('products', 'product_name', 'product.productName'),
    ('categories', 'category_name', 'product.categoryName'),
    ('order_details', 'unit_price', 'unitPrice'), ('order_details', 'unit_price', 'lineSales'),
    ('order_details', 'quantity', 'quantity'), ('order_details', 'quantity', 'lineSales'),
    ('order_details', 'discount', 'discount'), ('order_details', 'discount', 'lineSales')
) AS edges(source_table, counted, target_field)
JOIN filled USING (counted)
