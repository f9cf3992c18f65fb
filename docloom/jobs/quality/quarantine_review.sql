WITH held AS (SELECT DISTINCT table_name, row_key FROM {{harvested_rule_load}}),
line_fixes AS (
    FROM {{line_changes}} WHERE commit_no > 5000000000
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id ORDER BY commit_no DESC, deleted DESC, change_id DESC) = 1
), usable_line_fixes AS (
    SELECT order_id, product_id, deleted, image.discount, image.quantity, image.unit_price FROM line_fixes
    WHERE deleted OR (image.discount IS NOT NULL AND image.quantity IS NOT NULL AND image.unit_price IS NOT NULL)
), lines AS (
    FROM usable_line_fixes
    UNION ALL BY NAME
    FROM order_details ANTI JOIN usable_line_fixes USING (order_id, product_id)
), listed AS (
    FROM {{last_feed_entries}} WHERE product_name IS NOT NULL AND discontinued IS NOT NULL
), articles AS (
    FROM listed UNION ALL BY NAME FROM products ANTI JOIN listed USING (product_id)
), checked AS (
    SELECT 'order_details' AS table_name, order_id || ':' || product_id AS row_key, deleted,
           list_filter([IF(discount NOT BETWEEN 0 AND 1, 'discount', NULL), IF(quantity <= 0, 'quantity', NULL),
                        IF(unit_price < 0, 'unit_price', NULL)], lambda name: name IS NOT NULL) AS failing_columns
    FROM lines
    UNION ALL
    SELECT 'products', CAST(product_id AS VARCHAR), FALSE,
           list_filter([IF(reorder_level < 0, 'reorder_level', NULL), IF(unit_price < 0, 'unit_price', NULL),
                        IF(units_in_stock < 0, 'units_in_stock', NULL), IF(units_on_order < 0, 'units_on_order', NULL)],
                       lambda name: name IS NOT NULL)
    FROM articles
)
SELECT table_name, row_key,
       CASE WHEN deleted THEN 'withdrawn' WHEN len(failing_columns) = 0 THEN 'released' ELSE 'held' END AS outcome,
       failing_columns
FROM held JOIN checked USING (table_name, row_key)
