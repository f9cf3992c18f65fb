SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY line_sales DESC, order_id) AS INT)
       AS hit_no,
       order_id, line_sales, count(*) OVER (PARTITION BY product_id) AS doc_count
FROM (SELECT *, CAST(unit_price * quantity * (1 - discount) AS DECIMAL(38, 4)) AS line_sales FROM order_details)
QUALIFY hit_no <= 3
