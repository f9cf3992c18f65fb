-- The true numbers that bucket_cardinality estimates.
SELECT category_name, count(*) AS doc_count, count(DISTINCT customer_id) AS approx_customers,
       count(DISTINCT order_id) AS approx_orders
FROM {{served_lines}}
WHERE category_name IS NOT NULL
GROUP BY category_name
