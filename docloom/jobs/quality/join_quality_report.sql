WITH links(left_table, right_table, join_key) AS (
    VALUES ('order_headers', 'customer_accounts', 'customer_id'), ('order_headers', 'employees', 'employee_id'),
           ('order_details', 'order_headers', 'order_id'), ('order_details', 'products', 'product_id'),
           ('products', 'categories', 'category_id'), ('order_details', 'product_feed', 'product_id')
), keys(owner, join_key, value) AS (
    SELECT 'customer_accounts', 'customer_id', customer_id FROM customer_accounts
    UNION ALL SELECT 'order_headers', 'customer_id', customer_id FROM order_headers
    UNION ALL SELECT 'order_headers', unnest(['order_id', 'employee_id']), unnest([order_id, employee_id])
    FROM order_headers
    UNION ALL SELECT 'order_details', unnest(['order_id', 'product_id']), unnest([order_id, product_id])
    FROM order_details
    UNION ALL SELECT 'products', unnest(['product_id', 'category_id']), unnest([product_id, category_id]) FROM products
    UNION ALL SELECT 'employees', 'employee_id', employee_id FROM employees
    UNION ALL SELECT 'categories', 'category_id', category_id FROM categories
    UNION ALL SELECT 'product_feed', 'product_id', product_id FROM product_feed
), sides AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM links JOIN keys USING (join_key)),
pairs AS (
    SELECT left_table, right_table, l.row_no AS l, r.row_no AS r,
           count(l.row_no) OVER (PARTITION BY r.row_no) AS children
    FROM (FROM sides WHERE owner = left_table) l
    FULL JOIN (FROM sides WHERE owner = right_table) r USING (left_table, right_table, value)
)
SELECT left_table, right_table, join_key, count(DISTINCT l) AS left_rows, count(DISTINCT r) AS right_rows,
       count(l + r) AS output_rows, count(l) FILTER (r IS NULL) AS unmatched_left,
       count(r) FILTER (l IS NULL) AS unmatched_right,
       (SELECT count(value) FROM (
            SELECT value FROM keys k WHERE k.owner = links.right_table AND k.join_key = links.join_key
            GROUP BY value HAVING count(*) > 1)) AS duplicate_right_keys,
       coalesce(max(children) FILTER (r IS NOT NULL), 0) AS max_children
FROM links LEFT JOIN pairs USING (left_table, right_table)
GROUP BY left_table, right_table, join_key
