SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INT) AS bucket_no, *
FROM (
    SELECT customer.customer_id, count(*) AS doc_count, sum(coalesce(total_amount, 0)) AS revenue
    FROM order_documents WHERE customer.customer_id IS NOT NULL GROUP BY ALL
)
QUALIFY bucket_no <= 5
