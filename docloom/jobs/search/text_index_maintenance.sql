WITH refreshed AS (
    SELECT f.product_id, f.product_name, p.description
    FROM product_feed f LEFT JOIN products p ON p.product_id = f.product_id
    WHERE f.product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.product_id ORDER BY f.feed_no DESC) = 1
), analysed AS (
    SELECT product_id, field_name, regexp_extract_all(lower(text), '[\pL\pM\p{Nd}]+') AS tokens
    FROM (UNPIVOT refreshed ON product_name, description INTO NAME field_name VALUE text)
), placed AS (
    SELECT product_id, field_name, CAST(len(tokens) AS INT) AS field_length, unnest(tokens) AS term,
           generate_subscripts(tokens, 1) AS place
    FROM analysed
)
SELECT field_name, term, product_id, list(CAST(place AS INT) ORDER BY place) AS positions, field_length,
       count(*) OVER (PARTITION BY field_name, term) AS doc_count
FROM placed
GROUP BY field_name, term, product_id, field_length
