FROM {{update_from_entities}}
UNION ALL
SELECT product_id, f.product_name, l.unit_price, l.units_in_stock, NULL, 'inserted'
FROM {{first_feed_entries}} f JOIN {{last_feed_entries}} l USING (product_id) ANTI JOIN products USING (product_id)
