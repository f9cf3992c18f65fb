SELECT order_id, status_code AS old_status_code, ship_via AS old_ship_via, 3 AS status_code,
       CAST(NULL AS INT) AS ship_via, required_date
FROM order_headers h
WHERE shipped_date IS NULL AND required_date < TIMESTAMP '2025-01-01' AND h.status_code IN (1, 2, 3)
