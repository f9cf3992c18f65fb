SELECT *, first_value(product_id) OVER (PARTITION BY barcode ORDER BY feed_no) AS owner_id,
       product_id = owner_id AS accepted
FROM (SELECT DISTINCT feed_no, product_id, barcode FROM product_feed WHERE product_id IS NOT NULL AND barcode <> '')
