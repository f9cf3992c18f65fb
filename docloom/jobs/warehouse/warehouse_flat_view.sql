WITH records AS {{warehouse_records}}
SELECT f.fields[9] || '-' || CAST(f.fields[10] AS INT) AS id,
       try_cast('0' || regexp_extract(replace(f.fields[9], 'SO', ''), '^\d*') AS BIGINT) AS order_id,
       CAST(f.fields[24] AS DATE) AS order_date, c.fields[3] AS customer_id, 'USA' AS country,
       c.fields[7] AS employee_last_name, p.fields[6] AS product_category,
       CAST(f.fields[19] AS DECIMAL(19, 4)) AS line_sales
FROM (FROM records WHERE layout = 'fact') f
JOIN (FROM records WHERE layout = 'customer') c ON CAST(c.fields[1] AS BIGINT) = CAST(f.fields[5] AS BIGINT)
JOIN (FROM records WHERE layout = 'product') p ON CAST(p.fields[1] AS BIGINT) = CAST(f.fields[1] AS BIGINT)
