SELECT order_id || ':' || product_id AS id, CAST(order_id AS VARCHAR) AS order_id, order_date,
       struct_pack(customer_id, company_name, contact_name, country) AS customer,
       CASE WHEN employee_id IS NOT NULL THEN struct_pack(employee_id, first_name, last_name, title) END AS employee,
       struct_pack(product_id, product_name, category_name) AS product,
       CAST(unit_price AS DOUBLE) AS unit_price, quantity, CAST(discount AS DOUBLE) AS discount,
       CAST(line_sales AS DOUBLE) AS line_sales
FROM {{served_lines}}
