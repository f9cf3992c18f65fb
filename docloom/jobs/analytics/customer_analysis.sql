WITH lines AS (
    SELECT *, round(line_sales, 2) AS sales
    FROM {{served_lines}} WHERE employee_id IS NOT NULL AND category_id IS NOT NULL
), totals AS (
    SELECT customer_id, company_name, country, count(DISTINCT order_id) AS total_orders, sum(sales) AS total_sales,
           CAST(total_sales * 100 AS HUGEINT) AS cents, max(order_date) AS last_order_date,
           CAST(date_diff('day', CAST(last_order_date AS DATE), DATE '2025-01-01') AS INT) AS days_since,
           first(first_name || ' ' || last_name ORDER BY order_date DESC NULLS LAST, order_id DESC) AS handled_by
    FROM lines GROUP BY customer_id, company_name, country
), favourites AS (
    SELECT customer_id, category_name AS top_category FROM lines GROUP BY customer_id, category_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(sales) DESC, category_name NULLS LAST) = 1
)
SELECT customer_id, company_name, country, total_orders, total_sales,
       CAST(CAST((2 * cents + sign(cents) * total_orders) // (2 * total_orders) AS BIGINT) * 0.01 AS DECIMAL(18, 2))
           AS avg_order_value,
       last_order_date, days_since, top_category, handled_by,
       rank() OVER (PARTITION BY country ORDER BY total_sales DESC) AS country_rank,
       CASE WHEN total_sales > 100000 THEN 'Platinum' WHEN total_sales > 50000 THEN 'Gold'
            WHEN total_sales > 10000 THEN 'Silver' ELSE 'Bronze' END AS segment,
       CASE WHEN days_since <= 90 THEN 'Active' WHEN days_since <= 180 THEN 'At Risk' ELSE 'Dormant' END AS status
FROM totals JOIN favourites USING (customer_id)
