SELECT customer_id, company_name, count(DISTINCT order_id) AS matching_orders, count(*) AS matching_lines
FROM customer_accounts JOIN order_headers USING (customer_id) JOIN order_details USING (order_id)
WHERE freight > 50 AND shipped_date IS NOT NULL AND quantity >= 30 AND discount >= 0.10
GROUP BY customer_id, company_name
