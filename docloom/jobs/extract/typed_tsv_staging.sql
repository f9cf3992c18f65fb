-- The figures of the source tables, which the staged copy must have too.
WITH cells AS (
    SELECT 'order_details' AS table_name, * FROM (SELECT encode(CAST(COLUMNS(*) AS VARCHAR)) FROM order_details)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_headers', * FROM (SELECT encode(CAST(COLUMNS(*) AS VARCHAR)) FROM order_headers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customer_accounts', * FROM (SELECT encode(COLUMNS(*)) FROM customer_accounts)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM (SELECT encode(CAST(COLUMNS(*) AS VARCHAR)) FROM products)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'employees', * FROM (SELECT encode(CAST(COLUMNS(*) AS VARCHAR)) FROM employees)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'categories', *
        FROM (SELECT encode(CAST(COLUMNS(* EXCLUDE (picture)) AS VARCHAR)), picture FROM categories)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count, row_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN data_type IN ('VARCHAR', 'BLOB') THEN CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) END
           AS byte_count
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('order_details', 'order_headers', 'customer_accounts', 'products', 'employees', 'categories')
GROUP BY table_name, column_name, data_type
