SELECT product_id, category_id, unit_price, avg(unit_price) OVER () AS overall_avg,
       avg(unit_price) OVER category AS category_avg
FROM products
WINDOW category AS (PARTITION BY category_id)
QUALIFY category_id IS NOT NULL
    AND unit_price * count(unit_price) OVER () > sum(unit_price) OVER ()
    AND unit_price * count(unit_price) OVER category > sum(unit_price) OVER category
