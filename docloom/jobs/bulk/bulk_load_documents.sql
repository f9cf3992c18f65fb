SELECT id, count(*) OVER (PARTITION BY id) AS write_count, file_name, line_no,
       document ->> '$.orderId' AS order_id, document ->> '$.customer.customerId' AS customer_id,
       document ->> '$.product.productName' AS product_name, CAST(document ->> '$.lineSales' AS DOUBLE) AS line_sales
FROM {{checked_bulk_pairs}}
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
