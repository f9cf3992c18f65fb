SELECT product_id, f.product_name, f.unit_price, f.units_in_stock, description,
       CASE change_kind WHEN 'added' THEN 'inserted' WHEN 'changed' THEN 'updated' ELSE 'unchanged' END AS outcome
FROM {{last_feed_entries}} f LEFT JOIN products USING (product_id) LEFT JOIN {{snapshot_diff}} USING (product_id)
