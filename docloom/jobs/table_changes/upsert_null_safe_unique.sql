WITH incoming AS (
    FROM product_feed WHERE product_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_name, supplier_id ORDER BY feed_no DESC) = 1
)
SELECT p.product_id, coalesce(p.product_name, f.product_name) AS product_name,
       coalesce(p.supplier_id, f.supplier_id) AS supplier_id,
       CASE WHEN f.feed_no IS NULL THEN p.unit_price ELSE f.unit_price END AS unit_price,
       CASE WHEN f.feed_no IS NULL THEN p.units_in_stock ELSE f.units_in_stock END AS units_in_stock,
       CASE WHEN f.feed_no IS NULL THEN 'kept' WHEN p.product_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM products p FULL JOIN incoming f
    ON f.product_name = p.product_name AND f.supplier_id IS NOT DISTINCT FROM p.supplier_id
