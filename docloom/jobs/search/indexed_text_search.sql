-- The same searches as a scan of all texts. DuckDB measures edit distance in bytes, hence the replaced characters.
WITH tokens AS (
    SELECT *, regexp_replace(token, '[^a-z]', '#', 'g') AS narrow,
           string_agg(token, ' ') OVER (
               PARTITION BY product_id, field ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) || ' ' AS run
    FROM {{product_tokens}}
), searches(kind, text) AS (
    VALUES ('match', 'Smoked CRÈME'), ('match', 'cheese, honey'), ('phrase', 'sea salt'),
           ('phrase', 'cold pressed olive oil'), ('phrase', 'with with'), ('prefix', 'choc'), ('wildcard', 'p?pp*'),
           ('fuzzy', 'choclate'), ('fuzzy', 'tee')
)
SELECT kind || ' ' || field || ': ' || text AS query_name, product_id,
       CAST(CASE kind WHEN 'match' THEN count(DISTINCT token) WHEN 'phrase' THEN len(string_split(text, ' '))
                      ELSE 1 END AS INT) AS terms_matched,
       list(CAST(place AS INT) ORDER BY place) AS positions
FROM tokens
JOIN searches ON CASE kind
    WHEN 'match' THEN list_contains(regexp_extract_all(lower(text), '\pL+'), token)
    WHEN 'phrase' THEN starts_with(run, text || ' ')
    WHEN 'prefix' THEN starts_with(token, text)
    WHEN 'wildcard' THEN token LIKE translate(text, '?*', '_%')
    ELSE levenshtein(narrow, text) <= IF(length(text) > 5, 2, 1) END
GROUP BY kind, field, text, product_id
