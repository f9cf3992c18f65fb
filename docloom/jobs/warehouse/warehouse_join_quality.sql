WITH records AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM {{warehouse_records}} WHERE status = 'loaded'
), links(right_table, key_at) AS (VALUES ('customer', 5), ('product', 1)),
facts AS (
    SELECT right_table, CAST(fields[key_at] AS BIGINT) AS value, row_no AS l FROM records JOIN links ON layout = 'fact'
), dimensions AS (
    SELECT layout AS right_table, CAST(fields[1] AS BIGINT) AS value, row_no AS r,
           count(*) OVER (PARTITION BY layout, CAST(fields[1] AS BIGINT)) AS copies
    FROM records WHERE layout <> 'fact'
), pairs AS (
    SELECT *, count(l) OVER (PARTITION BY r) AS children FROM facts FULL JOIN dimensions USING (right_table, value)
)
SELECT 'fact' AS left_table, right_table, right_table || '_key' AS join_key,
       count(DISTINCT l) AS left_rows, count(DISTINCT r) AS right_rows, count(l + r) AS output_rows,
       count(l) FILTER (r IS NULL) AS unmatched_left, count(r) FILTER (l IS NULL) AS unmatched_right,
       count(DISTINCT value) FILTER (copies > 1) AS duplicate_right_keys,
       coalesce(max(children) FILTER (r IS NOT NULL), 0) AS max_children
FROM links LEFT JOIN pairs USING (right_table)
GROUP BY right_table
