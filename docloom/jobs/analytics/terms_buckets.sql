WITH entries AS (
    SELECT 'country' AS agg_name, 10 AS size, order_id, lower(customer.country) AS bucket_key FROM order_documents
    UNION
    SELECT 'company', 10, order_id, customer.company_name
    FROM order_documents WHERE length(customer.company_name) <= 256
    UNION
    SELECT 'category', 100, order_id, unnest(order_lines).product.category_name FROM order_documents
)
SELECT agg_name, CAST(row_number() OVER (PARTITION BY agg_name ORDER BY count(*) DESC, bucket_key) AS INT) AS bucket_no,
       bucket_key, count(*) AS doc_count
FROM entries
WHERE bucket_key IS NOT NULL
GROUP BY agg_name, size, bucket_key
QUALIFY bucket_no <= size
