WITH queries(query_name, terms, needed) AS (
    VALUES ('any', ['smoked', 'crème'], 1), ('all', ['cheese', 'honey'], 2),
           ('most', ['organic', 'dark', 'chocolate', 'tea', 'pepper'], 3)
)
SELECT query_name, product_id, CAST(count(DISTINCT token) AS INT) AS tokens_matched
FROM (SELECT *, unnest(terms) AS token FROM queries) JOIN {{product_tokens}} USING (token)
WHERE field = 'description'
GROUP BY query_name, product_id, needed
HAVING tokens_matched >= needed
UNION ALL
SELECT 'empty_all', product_id, 0 FROM products
