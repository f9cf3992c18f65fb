WITH cells AS (
    SELECT customer_id, category_name, product_name, grouping(category_name, product_name) AS left_out,
           struct_pack(doc_count := count(*), revenue := sum(line_sales), avg_sales := avg(line_sales),
                       max_sales := max(line_sales), last_order_date := max(order_date)) AS figures
    FROM {{served_lines}}
    GROUP BY customer_id, ROLLUP (category_name, product_name)
), customers AS (
    SELECT *, row_number() OVER (ORDER BY figures.revenue DESC, customer_id) AS place, CAST(place AS VARCHAR) AS path
    FROM cells WHERE left_out = 3
    QUALIFY place <= 500
), kinds AS (
    SELECT c.*, above.path AS parent,
           row_number() OVER (PARTITION BY above.path ORDER BY c.figures.doc_count DESC, c.category_name) AS place
    FROM cells c JOIN customers above USING (customer_id)
    WHERE c.left_out = 1 AND c.category_name IS NOT NULL
), goods AS (
    SELECT c.*, above.parent || '.' || above.place AS parent,
           row_number() OVER (
               PARTITION BY above.parent, above.place ORDER BY c.figures.revenue, c.product_name) AS place
    FROM cells c JOIN kinds above USING (customer_id, category_name)
    WHERE c.left_out = 0 AND c.product_name IS NOT NULL AND above.place <= 5
)
SELECT path AS bucket_path, 1 AS depth, customer_id AS bucket_key, figures.* FROM customers
UNION ALL SELECT parent || '.' || place, 2, category_name, figures.* FROM kinds WHERE place <= 5
UNION ALL SELECT parent || '.' || place, 3, product_name, figures.* FROM goods WHERE place <= 3
