WITH runs AS (
    SELECT product_id, place,
           string_agg(token, ' ') OVER (
               PARTITION BY product_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM {{product_tokens}}
    WHERE field = 'description'
)
SELECT phrase, product_id, CAST(count(*) AS INT) AS occurrences, CAST(min(place) AS INT) AS first_position
FROM runs
JOIN (VALUES ('sea salt'), ('cold pressed olive oil'), ('with with')) AS phrases(phrase)
  ON starts_with(run || ' ', phrase || ' ')
GROUP BY phrase, product_id
