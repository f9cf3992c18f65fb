WITH postings AS (
    SELECT field, token, product_id, list(CAST(place AS INT) ORDER BY place) AS positions
    FROM {{product_tokens}} WHERE regexp_full_match(token, '[\pL\pM]+') AND length(token) BETWEEN 4 AND 64 GROUP BY ALL
), words AS (
    SELECT field, token, count(*) AS products FROM postings GROUP BY ALL
), suspects AS (
    SELECT a.field, a.token, a.products AS doc_count, b.token AS correction, b.products AS correction_count
    FROM words AS a JOIN words AS b
        ON a.field = b.field AND b.products >= 5 * a.products AND abs(length(a.token) - length(b.token)) <= 1,
        unnest(range(length(a.token) + 1)) AS cuts (cut)
    WHERE left(a.token, cut) = left(b.token, cut) AND (
        substr(a.token, cut + 2) IN (substr(b.token, cut + 1), substr(b.token, cut + 2))
        OR substr(a.token, cut + 1) = substr(b.token, cut + 2)
    )
    QUALIFY row_number() OVER (PARTITION BY a.field, a.token ORDER BY b.products DESC, b.token) = 1
)
SELECT product_id, field AS field_name, token AS term, doc_count, correction, correction_count, positions
FROM suspects JOIN postings USING (field, token)
