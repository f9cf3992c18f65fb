SELECT product_id, product_name, unit_price, units_in_stock, description, 'kept' AS outcome FROM products
UNION ALL
SELECT product_id, product_name, unit_price, units_in_stock, NULL, 'inserted'
FROM {{first_feed_entries}} ANTI JOIN products USING (product_id)
