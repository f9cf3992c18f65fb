SELECT order_id, product_id, commit_no, deleted, image.unit_price, image.quantity, image.discount
FROM {{line_changes}}
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY commit_no DESC, deleted DESC, change_id DESC) = 1
