WITH orders AS (
    SELECT customer_id, order_id, order_date,
           (row_number() OVER (PARTITION BY customer_id ORDER BY order_id) - 1) // 1000 + 1 AS doc_no,
           (SELECT coalesce(sum(unit_price * quantity * (1 - discount)), 0)
            FROM order_details d WHERE d.order_id = h.order_id) AS amount
    FROM order_headers h
), history AS (
    SELECT customer_id, min(order_date) AS created_at, sum(amount) AS spend,
           bool_or(order_date >= TIMESTAMP '2024-10-03') AS active
    FROM orders GROUP BY customer_id
), pages AS (
    SELECT customer_id, doc_no, list(struct_pack(order_id, amount) ORDER BY order_id) AS order_list
    FROM orders GROUP BY customer_id, doc_no
)
SELECT customer_id, CAST(coalesce(doc_no, 1) AS INT) AS doc_no, company_name, created_at,
       coalesce(spend, 0) AS total_spend, coalesce(active, FALSE) AS is_active, coalesce(order_list, []) AS order_list
FROM customer_accounts LEFT JOIN history USING (customer_id) LEFT JOIN pages USING (customer_id)
