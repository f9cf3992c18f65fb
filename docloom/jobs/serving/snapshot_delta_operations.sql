WITH lines AS (
    SELECT order_id || ':' || product_id AS id, product_id
    FROM order_details JOIN order_headers USING (order_id) JOIN customer_accounts USING (customer_id)
), earlier AS (
    SELECT id, product_name, category_name
    FROM lines JOIN products USING (product_id) LEFT JOIN categories USING (category_id)
), later AS (
    SELECT id, product_name, category_name
    FROM lines JOIN {{last_feed_entries}} USING (product_id) LEFT JOIN categories USING (category_id)
)
SELECT id, CASE WHEN later.id IS NULL THEN 'tombstone' ELSE 'upsert' END AS op, 6000000000 AS commit_no,
       later.product_name, later.category_name
FROM earlier FULL JOIN later USING (id)
WHERE earlier.id IS NULL OR later.id IS NULL
   OR earlier.product_name IS DISTINCT FROM later.product_name
   OR earlier.category_name IS DISTINCT FROM later.category_name
