SELECT CAST(year(order_date) AS INT) AS order_year, sum(line_sales) AS total_revenue,
       count(*) AS sales_line_count, avg(line_sales) AS average_line_sales
FROM {{warehouse_flat_view}}
GROUP BY order_year
