WITH used AS (FROM {{line_changes}} WHERE arrived_at <= committed_at + INTERVAL 120 HOUR),
winners AS (
    FROM used
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY commit_no DESC, deleted DESC,
        change_id DESC) = 1
)
SELECT order_id, product_id, commit_no, committed_at, deleted, image.quantity
FROM winners
WHERE NOT deleted OR committed_at >= (SELECT max(committed_at) - INTERVAL 120 HOUR FROM used)
