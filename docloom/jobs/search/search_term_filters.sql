WITH flags AS (
    SELECT order_id, customer.country = 'Brelund' AS term, lower(customer.country) = 'brelund' AS normalized,
           customer.country IN ('Cassorie', 'Fjørlund', 'Jorund Isles') AS one_of,
           total_amount BETWEEN 500 AND 1000 AS amount_between, total_amount > 5000 AS amount_above,
           date_trunc('month', order_date) = DATE '2024-03-01' AS date_range,
           list_count(order_lines) > 0 AS has_lines, employee.title IS NULL AS no_title
    FROM order_documents
)
SELECT filter_name, order_id
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (order_id)) INTO NAME filter_name VALUE is_hit)
WHERE is_hit
