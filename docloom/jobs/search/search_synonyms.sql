WITH analysed AS (
    SELECT product_id, place,
           CASE WHEN token IN ('soda', 'pop') THEN 'beverages' WHEN token = 'veggies' THEN 'produce'
                WHEN token = 'sea' AND lead(token) OVER name = 'food' THEN 'seafood'
                WHEN token = 'food' AND lag(token) OVER name = 'sea' THEN NULL ELSE token END AS term
    FROM {{product_tokens}}
    WHERE field = 'product_name'
    WINDOW name AS (PARTITION BY product_id ORDER BY place)
)
SELECT DISTINCT query_text, product_id, analysed_name
FROM analysed
JOIN (VALUES ('Pop', 'beverages'), ('sea food', 'seafood'), ('produce', 'produce')) AS queries(query_text,
    term) USING (term)
JOIN (SELECT product_id, string_agg(term, ' ' ORDER BY place) AS analysed_name FROM analysed GROUP BY product_id)
    USING (product_id)
