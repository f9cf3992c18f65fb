SELECT product_id, product_name, unit_price, units_in_stock, description, 'kept' AS outcome
FROM products ANTI JOIN product_feed USING (product_id)
UNION ALL
SELECT product_id, product_name, unit_price, units_in_stock, NULL,
       CASE WHEN product_id IN (SELECT product_id FROM products) THEN 'replaced' ELSE 'inserted' END
FROM {{last_feed_entries}}
