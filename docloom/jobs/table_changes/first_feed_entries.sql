-- Per product id, its first row in the feed.
FROM product_feed WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_no) = 1
