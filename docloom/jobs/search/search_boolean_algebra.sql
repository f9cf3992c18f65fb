SELECT order_id, a AND b AND c AS all_of, a OR b OR c AS any_of, NOT a AS not_a, a <> b AS a_xor_b,
       NOT (a AND b) AS a_nand_b, NOT a OR b AS a_implies_b, (a OR NOT b) AND c AS compound,
       TRUE AS empty_and, FALSE AS empty_or
FROM (
    SELECT order_id, (customer.country = 'Avenor') IS TRUE AS a, (total_amount >= 1000) IS TRUE AS b,
           employee.title IS NOT NULL AS c
    FROM order_documents
)
