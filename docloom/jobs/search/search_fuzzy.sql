-- DuckDB measures edit distance in bytes, so each other character is first replaced by one that no term has.
SELECT term, product_id, CAST(levenshtein(regexp_replace(token, '[^a-z]', '#', 'g'), term) AS INT) AS distance,
       token AS best_token
FROM (
    SELECT *, unnest(['chees', 'creme', 'choclate', 'tee', 'ta']) AS term, unnest([2, 1, 2, 1, 0]) AS edits
    FROM {{product_tokens}}
    WHERE field = 'product_name'
)
WHERE distance <= edits
QUALIFY row_number() OVER (PARTITION BY term, product_id ORDER BY distance, token) = 1
