SELECT 'raw_ids' AS test_name, product_id FROM products WHERE product_id NOT IN (SELECT product_id FROM product_feed)
UNION ALL
SELECT 'known_ids', product_id FROM products
WHERE product_id NOT IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'suppliers', product_id FROM products
WHERE supplier_id NOT IN (SELECT supplier_id FROM product_feed WHERE supplier_id IS NOT NULL AND discontinued = '1')
