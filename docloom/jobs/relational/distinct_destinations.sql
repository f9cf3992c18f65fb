SELECT DISTINCT customer_id, ship_country, ship_region, ship_city FROM order_headers WHERE shipped_date IS NOT NULL
