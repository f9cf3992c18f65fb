WITH orders AS (SELECT *, flatten(name_tokens) AS words FROM {{order_tokens}})
SELECT 1 AS query_no, order_id FROM orders
WHERE list_min([levenshtein(regexp_replace(word, '[^a-z]', '#', 'g'), 'chees') FOR word IN words]) <= 2
UNION ALL
SELECT 2, order_id FROM orders WHERE list_bool_or([word LIKE 'choc%' FOR word IN words])
UNION ALL
SELECT 3, order_id FROM orders WHERE 'seafood' IN words AND 'crab' NOT IN words AND employee.title = 'Field Seller'
UNION ALL
SELECT 4, order_id FROM orders
WHERE 'smoked' IN words AND ('honey' IN words
   OR list_bool_or([' ' || array_to_string(name, ' ') || ' ' LIKE '% olive oil %' FOR name IN name_tokens]))
