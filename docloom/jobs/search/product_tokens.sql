-- One row per token of a product's name or description, with its place from 1.
SELECT product_id, field, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
FROM (
    SELECT product_id, field, regexp_extract_all(lower(text), '[\pL\pM\p{Nd}]+') AS tokens
    FROM (UNPIVOT products ON product_name, description INTO NAME field VALUE text)
)
