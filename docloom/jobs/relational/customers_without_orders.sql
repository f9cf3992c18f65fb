SELECT c.customer_id, company_name, country
FROM customer_accounts c
LEFT JOIN order_headers h
  ON h.customer_id = c.customer_id AND h.order_date >= TIMESTAMP '2024-01-01' AND h.status_code = 5
WHERE h.order_id IS NULL
