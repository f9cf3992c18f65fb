WITH hits AS (
    SELECT order_id, total_amount, row_number() OVER (ORDER BY total_amount DESC NULLS LAST, order_id) AS place
    FROM order_documents WHERE customer.customer_id IS NOT NULL
)
SELECT h.order_id, h.total_amount, (h.place - 1) // 500 + 1 AS page_no, CAST((h.place - 1) % 500 + 1 AS INT) AS hit_no,
       c.total_amount AS after_amount, c.order_id AS after_order_id
FROM hits h LEFT JOIN hits c ON c.place = (h.place - 1) // 500 * 500
