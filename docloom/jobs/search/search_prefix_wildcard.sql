WITH names AS (FROM products JOIN {{product_tokens}} USING (product_id) WHERE field = 'product_name'),
keywords AS (FROM products WHERE length(product_name) <= 256)
SELECT 'token_prefix' AS query_name, product_id, product_name FROM names WHERE token LIKE 'choc%'
UNION SELECT 'token_wildcard', product_id, product_name FROM names WHERE token SIMILAR TO 'p.pp.*'
UNION SELECT 'keyword_prefix', product_id, product_name FROM keywords WHERE product_name LIKE 'Br%'
UNION SELECT 'keyword_wildcard', product_id, product_name
FROM keywords WHERE regexp_matches(product_name, '(?s) S.ok.* C')
