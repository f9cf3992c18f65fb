WITH changes AS {{line_changes}}, compared AS (
    SELECT c.change_id, c.order_id, c.product_id, c.op, c.commit_no, max(e.commit_no) AS stored_commit_no,
           list(e.commit_no) FILTER (WHERE e.deleted) AS deletes
    FROM changes c JOIN changes e USING (order_id, product_id)
    WHERE (e.arrived_at, e.change_id) < (c.arrived_at, c.change_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (deletes),
       CASE WHEN op <> 'd' AND commit_no <= stored_commit_no AND list_contains(deletes, stored_commit_no)
           THEN 'tombstone'
            WHEN commit_no < stored_commit_no THEN 'stale' END AS reason
FROM compared
WHERE reason IS NOT NULL
