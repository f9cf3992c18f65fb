SELECT country, count(DISTINCT order_id) AS order_count,
       round(sum(unit_price * quantity * (1 - discount)), 2) AS total_revenue
FROM order_details JOIN order_headers USING (order_id) JOIN customer_accounts USING (customer_id)
GROUP BY country
