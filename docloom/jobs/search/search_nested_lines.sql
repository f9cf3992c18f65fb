WITH lines AS (
    SELECT order_id, customer.customer_id, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS place
    FROM order_documents
)
SELECT order_id, customer_id, CAST(count(*) AS INT) AS matching_lines, CAST(min(place) AS INT) AS first_position
FROM lines
WHERE line.product.category_name = 'Drinks' AND line.quantity >= 10 AND line.discount > 0
  AND order_id NOT IN (SELECT order_id FROM lines WHERE line.product.category_name = 'Catch')
GROUP BY order_id, customer_id
