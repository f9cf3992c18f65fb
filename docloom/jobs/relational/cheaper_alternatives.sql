SELECT p.product_id, p.category_id, p.unit_price, count(a.product_id) AS alternatives,
       max(a.unit_price) AS nearest_price,
       first(a.product_id ORDER BY a.unit_price DESC, a.product_id) AS nearest_product_id
FROM products p
LEFT JOIN (FROM products WHERE discontinued = '0' AND (units_in_stock > 0 OR units_on_order > 0)) a
  ON a.category_id = p.category_id AND a.unit_price < p.unit_price
GROUP BY p.product_id, p.category_id, p.unit_price
