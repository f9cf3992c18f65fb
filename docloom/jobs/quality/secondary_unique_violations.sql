SELECT *, count(*) AS row_count
FROM (
    SELECT 'customer_accounts' AS table_name, company_name AS first_part, postal_code AS second_part
    FROM customer_accounts
    UNION ALL SELECT 'products', product_name, CAST(supplier_id AS VARCHAR) FROM products
)
WHERE first_part <> '' AND second_part <> ''
GROUP BY ALL
HAVING row_count > 1
