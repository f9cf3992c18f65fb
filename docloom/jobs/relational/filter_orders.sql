SELECT order_id, customer_id, required_date, shipped_date, freight, ship_region, ship_country
FROM order_headers
WHERE freight >= 10 AND (shipped_date IS NULL OR shipped_date > required_date)
  AND ship_via IN (1, 2, 3) AND status_code NOT IN (4, 6)
  AND ship_country ILIKE '%E%' AND ship_country NOT ILIKE 'd_a%' AND length(ship_city) > 5
  AND NOT (ship_region = 'West' AND ship_via = 2)
