SELECT product_id,
       CASE WHEN p.product_id IS NULL THEN 'added' WHEN f.product_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       CASE WHEN change_kind <> 'changed' THEN [] ELSE list_where(
           ['product_name', 'supplier_id', 'category_id', 'quantity_per_unit', 'unit_price', 'units_in_stock',
            'units_on_order', 'reorder_level', 'discontinued'],
           [p.product_name IS DISTINCT FROM f.product_name, p.supplier_id IS DISTINCT FROM f.supplier_id,
            p.category_id IS DISTINCT FROM f.category_id, p.quantity_per_unit IS DISTINCT FROM f.quantity_per_unit,
            p.unit_price IS DISTINCT FROM f.unit_price, p.units_in_stock IS DISTINCT FROM f.units_in_stock,
            p.units_on_order IS DISTINCT FROM f.units_on_order, p.reorder_level IS DISTINCT FROM f.reorder_level,
            p.discontinued IS DISTINCT FROM f.discontinued]) END AS changed_columns
FROM products p FULL JOIN {{last_feed_entries}} f USING (product_id)
WHERE change_kind <> 'changed' OR len(changed_columns) > 0
