WITH records AS (SELECT *, CAST(fields[1] AS BIGINT) AS row_key FROM {{warehouse_records}} WHERE status = 'loaded'),
facts AS (FROM records WHERE layout = 'fact')
SELECT (SELECT count(*) FROM records WHERE layout = 'customer') AS customer_count,
       (SELECT count(*) FROM records WHERE layout = 'product') AS product_count,
       (SELECT count(*) FROM facts) AS fact_count,
       (SELECT count(*) FROM facts f
        WHERE NOT EXISTS (FROM records r WHERE r.layout = 'product' AND r.row_key = f.row_key)
           OR NOT EXISTS (FROM records r WHERE r.layout = 'customer' AND r.row_key = CAST(f.fields[5] AS BIGINT))
       ) AS unmatched_facts,
       count(*) AS sales_line_count,
       (SELECT round(sum(CAST(fields[19] AS DECIMAL(19, 4))), 2) FROM facts) AS fact_revenue,
       round(sum(line_sales), 2) AS total_revenue, avg(line_sales) AS average_line_sales,
       min(order_date) AS min_order_date, max(order_date) AS max_order_date
FROM {{warehouse_flat_view}}
