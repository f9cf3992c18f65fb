SELECT feed_no, (SELECT coalesce(max(product_id), 0)
FROM products) + row_number() OVER (ORDER BY feed_no) AS product_id,
       product_name, unit_price, CAST(0 AS BIGINT) AS units_in_stock, '0' AS discontinued
FROM (SELECT DISTINCT * FROM product_feed WHERE product_id IS NULL AND product_name IS NOT NULL)
