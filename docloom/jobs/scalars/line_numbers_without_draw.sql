-- All that line_number_functions returns but its random draw.
SELECT order_id, product_id, round(s, 2) AS rounded, trunc(s, 1) AS truncated, CAST(ceil(s) AS BIGINT) AS ceiling_sales,
       CAST(floor(s) AS BIGINT) AS floor_sales, abs(s) AS abs_sales, CAST(sign(s) AS INT) AS sales_sign,
       quantity % 12 AS loose_units, CASE WHEN quantity >= 0 THEN sqrt(quantity) END AS root_quantity,
       pow(1 - discount, 3) AS compounded, CAST(s AS DOUBLE) / nullif(quantity, 0) AS net_unit_price,
       CAST(least(greatest(discount, 0), 1) AS DECIMAL(3, 2)) AS clamped_discount
FROM (SELECT *, CAST(unit_price * quantity * (1 - discount) AS DECIMAL(38, 4)) AS s FROM order_details)
