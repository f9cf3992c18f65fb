WITH words AS (FROM {{product_tokens}} WHERE field = 'description'),
corpus AS (
    SELECT product_id, count(*) AS length, count(*) OVER () AS size, avg(count(*)) OVER () AS mean_length
    FROM words GROUP BY product_id
), found AS (
    SELECT product_id, count(*) AS f, count(*) OVER (PARTITION BY token) AS n
    FROM words WHERE token IN ('smoked', 'herring', 'pepper') GROUP BY product_id, token
), scored AS (
    SELECT product_id,
           sum(ln(1 + (size - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean_length)))
               AS score
    FROM found JOIN corpus USING (product_id) GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, product_id) AS INT) AS hit_no, product_id, score
FROM scored JOIN products USING (product_id)
WHERE discontinued = '0'
QUALIFY hit_no <= 50
