SELECT row_number() OVER (
           ORDER BY status_code NULLS FIRST, freight DESC NULLS LAST, ship_country NULLS FIRST, order_id) AS row_no,
       order_id, status_code, freight, ship_country
FROM order_headers
QUALIFY row_no BETWEEN 101 AND 150
