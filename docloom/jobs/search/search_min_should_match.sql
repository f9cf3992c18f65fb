SELECT rule_name, order_id, clauses_met
FROM (
    SELECT order_id, CAST(len(list_filter([
               customer.country IN ('Avenor', 'Brelund'), total_amount >= 1500, order_date >= TIMESTAMP '2024-07-01',
               employee.title = 'Field Seller',
               list_contains([line.product.category_name FOR line IN order_lines], 'Drinks')
           ], lambda is_met: is_met)) AS INT) AS clauses_met
    FROM order_documents
)
JOIN (VALUES ('count', 2), ('percent', 3), ('expression', 4)) AS rules(rule_name, needed) ON clauses_met >= needed
