WITH entered AS (
    SELECT order_id, customer_id, order_date, count(product_id) AS source_lines,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS source_quantity
    FROM order_headers LEFT JOIN order_details USING (order_id) GROUP BY ALL
), indexed AS (
    SELECT order_id, customer.customer_id, coalesce(len(order_lines), 0) AS index_lines,
           CAST(coalesce(list_sum([line.quantity FOR line IN order_lines]), 0) AS BIGINT) AS index_quantity
    FROM order_documents
)
SELECT order_id, CASE WHEN e.order_id IS NULL THEN 'extra' WHEN i.order_id IS NULL THEN 'missing' ELSE 'stale' END
       AS finding,
       source_lines, index_lines, source_quantity, index_quantity
FROM entered e FULL JOIN indexed i USING (order_id)
WHERE finding = 'extra' OR (finding = 'missing' AND year(order_date) = 2024)
   OR (finding = 'stale' AND (e.customer_id IS DISTINCT FROM i.customer_id
                              OR source_lines <> index_lines OR source_quantity <> index_quantity))
