SELECT category_name, product_name, sum(d.unit_price * quantity * (1 - discount)) AS product_sales
FROM order_details d JOIN order_headers USING (order_id) JOIN products USING (product_id)
JOIN categories USING (category_id)
WHERE shipped_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-12-31'
  AND (category_name IS NULL OR category_name <> 'Grower''s Choice')
GROUP BY category_name, product_name
