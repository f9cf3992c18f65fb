SELECT order_id, product_id, customer_id, employee_id, reasons
FROM {{sync_candidates}}
WHERE len(reasons) > 0
