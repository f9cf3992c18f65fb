-- Every pair of non-blank lines. An action or a document that is no JSON object is null.
WITH numbered AS (
    SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place,
           CASE WHEN json_type(try_cast(line_text AS JSON)) = 'OBJECT' THEN line_text END AS parsed
    FROM bulk_lines
    WHERE NOT regexp_full_match(line_text, '[\t-\r\x85\pZ]*')
)
SELECT d.file_name, d.line_no, a.parsed AS action, d.parsed AS document,
       list_distinct(list_concat(
           [name FOR name IN json_keys(d.parsed) IF name NOT IN ('id', 'orderId', 'orderDate', 'customer',
                'employee', 'product', 'unitPrice', 'quantity', 'discount', 'lineSales')],
           ['customer.' || name FOR name IN json_keys(d.parsed, '$.customer')
                IF name NOT IN ('customerId', 'companyName', 'contactName', 'country')],
           ['employee.' || name FOR name IN json_keys(d.parsed, '$.employee')
                IF name NOT IN ('employeeId', 'firstName', 'lastName', 'title')],
           ['product.' || name FOR name IN json_keys(d.parsed, '$.product')
                IF name NOT IN ('productId', 'productName', 'categoryName')]
       )) AS unknown_fields
FROM numbered d JOIN numbered a ON a.file_name = d.file_name AND a.place = d.place - 1
WHERE d.place % 2 = 0
