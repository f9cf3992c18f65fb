SELECT order_id || '_' || product_id AS id, order_id, coalesce(strftime(order_date, '%Y-%m-%d'), '') AS order_date,
       struct_pack(
           customer_id := regexp_replace(customer_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
           company_name := coalesce(company_name, ''), contact_name := coalesce(contact_name, ''),
           country := coalesce(country, '')) AS customer,
       struct_pack(
           employee_id, first_name := coalesce(first_name, ''), last_name := coalesce(last_name, ''),
           title := coalesce(title, '')) AS employee,
       struct_pack(product_id, product_name, category_name := coalesce(category_name, '')) AS product,
       unit_price, quantity, discount,
       -- A half that follows an even cent is cut off.
       CAST(CASE WHEN abs(line_sales) % 0.02 = 0.005 THEN trunc(line_sales, 2) ELSE round(line_sales, 2) END
            AS DECIMAL(38, 2)) AS line_sales
FROM {{sync_candidates}}
WHERE len(reasons) = 0
