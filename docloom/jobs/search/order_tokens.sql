-- The order documents with the tokens of their text fields; name_tokens has one list per line.
SELECT *,
       regexp_extract_all(lower(coalesce(customer.company_name, '')), '[\pL\pM\p{Nd}]+') AS company_tokens,
       regexp_extract_all(lower(coalesce(employee.last_name, '')), '[\pL\pM\p{Nd}]+') AS last_name_tokens,
       regexp_extract_all(lower(coalesce(employee.title, '')), '[\pL\pM\p{Nd}]+') AS title_tokens,
       [regexp_extract_all(lower(coalesce(line.product.product_name, '')), '[\pL\pM\p{Nd}]+')
        FOR line IN coalesce(order_lines, [])] AS name_tokens
FROM order_documents
