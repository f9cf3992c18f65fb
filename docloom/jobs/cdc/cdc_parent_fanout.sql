WITH changes AS (
    SELECT source_table, count(DISTINCT change_id) AS change_count,
           CASE source_table
               WHEN 'order_headers' THEN CAST(order_id AS VARCHAR) WHEN 'customer_accounts' THEN customer_id
               WHEN 'products' THEN CAST(product_id AS VARCHAR) WHEN 'employees' THEN CAST(employee_id AS VARCHAR)
               WHEN 'categories' THEN CAST(category_id AS VARCHAR)
           END AS parent_key
    FROM change_log
    WHERE op IN ('c', 'u', 'd') AND commit_no > 5000000000 AND parent_key IS NOT NULL
    GROUP BY ALL
), uses AS (
    SELECT unnest(['order_headers', 'customer_accounts', 'employees', 'products', 'categories']) AS source_table,
           unnest([CAST(order_id AS VARCHAR), customer_id, CAST(handler_id AS VARCHAR), CAST(product_id AS VARCHAR),
                   CAST(listed_category_id AS VARCHAR)]) AS parent_key
    FROM {{served_lines}}
)
SELECT source_table, parent_key, change_count, count(uses.parent_key) AS document_count
FROM changes LEFT JOIN uses USING (source_table, parent_key)
GROUP BY ALL
