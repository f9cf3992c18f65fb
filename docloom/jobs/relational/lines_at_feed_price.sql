SELECT order_id, product_id, feed_no, unit_price, barcode
FROM order_details LEFT JOIN (SELECT DISTINCT * FROM product_feed) USING (product_id, unit_price)
