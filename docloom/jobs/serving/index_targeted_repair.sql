WITH changes AS (
    SELECT * FROM change_log WHERE op IN ('c', 'u', 'd') AND commit_no > 0 AND commit_no <= 5000000000
), touched_products AS (
    SELECT product_id FROM changes WHERE source_table = 'products'
    UNION
    SELECT product_id FROM products
    WHERE category_id IN (SELECT category_id FROM changes WHERE source_table = 'categories')
), suspects AS (
    SELECT order_id FROM changes WHERE source_table IN ('order_headers', 'order_details')
    UNION
    SELECT order_id FROM order_headers
    WHERE customer_id IN (SELECT customer_id FROM changes WHERE source_table = 'customer_accounts')
       OR employee_id IN (SELECT employee_id FROM changes WHERE source_table = 'employees')
    UNION
    SELECT order_id FROM order_details WHERE product_id IN (SELECT product_id FROM touched_products)
)
SELECT * FROM {{index_partial_reindex}} WHERE order_id IN (SELECT order_id FROM suspects)
