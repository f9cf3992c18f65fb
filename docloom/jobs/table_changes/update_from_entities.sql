SELECT product_id, p.product_name, f.unit_price, f.units_in_stock, description, 'updated' AS outcome
FROM products p JOIN {{last_feed_entries}} f USING (product_id)
UNION ALL
SELECT product_id, product_name, unit_price, units_in_stock, description, 'kept'
FROM products ANTI JOIN product_feed USING (product_id)
