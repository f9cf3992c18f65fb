SELECT ship_country, ship_via, count(*) AS order_count, count(freight) AS freight_count,
       count(DISTINCT customer_id) AS customer_count, min(freight) AS min_freight, max(freight) AS max_freight,
       sum(freight) AS sum_freight, avg(freight) AS avg_freight
FROM order_headers
GROUP BY ship_country, ship_via
HAVING freight_count >= 3
   AND sum_freight * (SELECT count(freight)
   FROM order_headers) > (SELECT sum(freight) FROM order_headers) * freight_count
