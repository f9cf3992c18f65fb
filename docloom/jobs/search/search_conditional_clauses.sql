SELECT CAST(row_number() OVER (ORDER BY order_id) AS INT) AS hit_no, order_id,
       CAST('veldrane' IN last_name_tokens AS INT) + CAST('seller' IN title_tokens AS INT) AS should_met
FROM {{order_tokens}}
WHERE list_has_any(company_tokens, ['market', 'foods', 'deli'])
  AND list_has_any([line.quantity FOR line IN order_lines], [1, 2, 3]) AND should_met > 0
ORDER BY order_id LIMIT 50 OFFSET 5
