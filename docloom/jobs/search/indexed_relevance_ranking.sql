WITH words AS (FROM {{product_tokens}}),
asked AS (
    SELECT query_text, unnest(list_distinct(string_split(query_text, ' '))) AS token
    FROM (VALUES ('smoked herring pepper'), ('sea salt'), ('honey cheese')) AS queries (query_text)
), texts AS (
    SELECT field, product_id, count(*) AS length, count(*) OVER (PARTITION BY field) AS size,
           avg(count(*)) OVER (PARTITION BY field) AS mean_length
    FROM words GROUP BY field, product_id
), found AS (
    SELECT field, token, product_id, count(*) AS f, count(*) OVER (PARTITION BY field, token) AS n
    FROM words GROUP BY field, token, product_id
), by_field AS (
    SELECT query_text, product_id,
           IF(field = 'product_name', 2, 1)
           * sum(ln(1 + (size - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean_length)))
               AS score
    FROM asked JOIN found USING (token) JOIN texts USING (field, product_id) GROUP BY query_text, product_id, field
)
SELECT query_text,
       CAST(row_number() OVER (PARTITION BY query_text ORDER BY round(max(score), 6) DESC, product_id) AS INT)
           AS hit_no,
       product_id, max(score) AS score
FROM by_field GROUP BY query_text, product_id
QUALIFY hit_no <= 50
