WITH lines AS {{served_lines}}, countries AS (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INT) AS country_no, country,
           count(*) AS country_docs
    FROM lines WHERE country IS NOT NULL GROUP BY country
    QUALIFY country_no <= 10
)
SELECT country_no,
       CAST(row_number() OVER (PARTITION BY country ORDER BY sum(line_sales) DESC, category_name) AS INT)
           AS category_no,
       country, category_name, country_docs, count(*) AS doc_count, sum(line_sales) AS revenue,
       avg(line_sales) AS avg_sales, max(line_sales) AS max_sales, max(order_date) AS last_order_date
FROM lines JOIN countries USING (country)
WHERE category_name IS NOT NULL
GROUP BY country_no, country, category_name, country_docs
QUALIFY category_no <= 5
