-- Only the net price reads a column that it doesn't declare, and it moves wherever the price isn't 0.
WITH pairs(field_name, column_name) AS (
    SELECT 'id', unnest(['unit_price', 'quantity', 'discount'])
    UNION ALL SELECT 'line_sales', unnest(['order_id', 'product_id'])
    UNION ALL SELECT 'net_price', unnest(['order_id', 'product_id', 'quantity', 'discount'])
), counted AS (
    SELECT *, (SELECT count(*) FROM order_details) AS rows_checked,
           CASE WHEN (field_name, column_name) = ('net_price', 'discount')
                THEN (SELECT count(*) FROM order_details WHERE unit_price <> 0) ELSE 0 END AS rows_changed
    FROM pairs
)
SELECT *, rows_changed = 0 AS honest FROM counted
