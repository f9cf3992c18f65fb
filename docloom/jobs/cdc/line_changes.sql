-- The distinct changes of order lines that have their whole key.
SELECT DISTINCT change_id, commit_no, committed_at, arrived_at, op, op = 'd' AS deleted, order_id, product_id,
       CASE WHEN op <> 'd' THEN row_image END AS image
FROM change_log
WHERE source_table = 'order_details' AND op IN ('c', 'u', 'd') AND order_id IS NOT NULL AND product_id IS NOT NULL
