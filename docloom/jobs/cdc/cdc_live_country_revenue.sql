SELECT country, count(*) AS line_count, count(DISTINCT order_id) AS order_count, coalesce(sum(line_sales), 0) AS revenue
FROM {{current_lines}}
GROUP BY country
