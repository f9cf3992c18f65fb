WITH fields AS (
    SELECT order_id, ['smoked', 'seafood', 'veldrane'] AS terms,
           [3 * len(list_intersect(flatten(name_tokens), terms)), 2 * len(list_intersect(company_tokens, terms)),
            len(list_intersect(last_name_tokens, terms))] AS scores
    FROM {{order_tokens}}
), scored AS (
    SELECT order_id, CAST(0.7 * list_max(scores) + 0.3 * CAST(list_sum(scores) AS INT) AS DECIMAL(6, 1)) AS score
    FROM fields
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, order_id) AS INT) AS hit_no, order_id, score
FROM scored
WHERE score > 0
QUALIFY hit_no <= 50
