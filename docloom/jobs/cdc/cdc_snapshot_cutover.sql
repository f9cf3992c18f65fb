WITH later AS (FROM {{cdc_versioned_upsert}} WHERE commit_no > 5000000000)
SELECT order_id, product_id, commit_no, unit_price, quantity, discount FROM later WHERE NOT deleted
UNION ALL
SELECT order_id, product_id, 5000000000, unit_price, quantity, discount
FROM order_details ANTI JOIN later USING (order_id, product_id)
