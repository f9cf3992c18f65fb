WITH checked AS (
    SELECT 'order_details' AS table_name, order_id || ':' || product_id AS row_key,
           unnest(['discount', 'quantity', 'unit_price']) AS column_name,
           unnest(['zero_to_one', 'positive', 'non_negative']) AS rule_name,
           unnest(CAST([discount, quantity, unit_price] AS DECIMAL(38, 2)[])) AS bad_value
    FROM order_details
    UNION ALL
    SELECT 'products', CAST(product_id AS VARCHAR),
           unnest(['unit_price', 'reorder_level', 'units_in_stock', 'units_on_order']), 'non_negative',
           unnest(CAST([unit_price, reorder_level, units_in_stock, units_on_order] AS DECIMAL(38, 2)[]))
    FROM products
)
FROM checked
WHERE bad_value < 0 OR (rule_name = 'positive' AND bad_value = 0) OR (rule_name = 'zero_to_one' AND bad_value > 1)
