-- A 32-bit number times 200 is exact as a double, and so is its distance from the price in half cents.
WITH losses(table_name, column_name, target_type, checked, lost) AS (
    SELECT 'order_details', 'unit_price', 'float', count(unit_price), count(*) FILTER (
               abs(CAST(CAST(CAST(unit_price AS VARCHAR) AS FLOAT) AS DOUBLE) * 200 - CAST(unit_price * 200
                   AS BIGINT)) >= 1)
    FROM order_details
    UNION ALL SELECT 'order_details', 'unit_price', 'double', count(unit_price), count(*) FILTER (
               abs(CAST(unit_price AS DOUBLE) * 200 - CAST(unit_price * 200 AS BIGINT)) >= 1) FROM order_details
    UNION ALL SELECT 'order_details', 'discount', 'long', count(discount),
                     count(*) FILTER (discount <> trunc(discount)) FROM order_details
    UNION ALL SELECT 'order_details', 'quantity', 'int', count(quantity),
                     count(quantity) - count(try_cast(quantity AS INT)) FROM order_details
    UNION ALL SELECT 'order_headers', 'order_id', 'int', count(order_id),
                     count(order_id) - count(try_cast(order_id AS INT)) FROM order_headers
    UNION ALL SELECT 'order_headers', 'order_date', 'date', count(order_date),
                     count(*) FILTER (CAST(order_date AS TIME) <> TIME '00:00:00') FROM order_headers
    UNION ALL SELECT 'products', 'reorder_level', 'int', count(reorder_level),
                     count(reorder_level) - count(try_cast(reorder_level AS INT)) FROM products
)
SELECT *, CASE WHEN lost = 0 THEN 'Lossless' ELSE 'LossyPrecision' END AS grade FROM losses
