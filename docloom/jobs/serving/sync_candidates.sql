-- The lines that have all their parents, with the reasons for which the sync refuses them.
SELECT *, list_filter([
           CASE WHEN order_id <= 0 THEN 'OrderId must be positive' END,
           CASE WHEN regexp_full_match(customer_id, '[\t-\r\x85\pZ]*') THEN 'CustomerId cannot be empty' END,
           CASE WHEN employee_id <= 0 THEN 'EmployeeId must be positive' END,
           CASE WHEN product_id <= 0 THEN 'ProductId must be positive' END
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM {{served_lines}}
WHERE employee_id IS NOT NULL AND category_id IS NOT NULL
