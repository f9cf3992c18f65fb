WITH counts AS (
    SELECT count(*) AS attempted, count(*) FILTER (WHERE bad) AS bad,
           count(*) FILTER (WHERE NOT bad AND line_sales > 0) > 0 AS sells
    FROM (SELECT *, unit_price < 0 OR quantity <= 0 OR discount NOT BETWEEN 0 AND 1 AS bad FROM {{served_lines}})
), loads AS (
    SELECT 1 AS index_version, attempted, bad AS rejected, sells AS passed FROM counts
    UNION ALL
    SELECT 2, attempted, 0, sells AND bad = 0 FROM counts
)
SELECT index_version, (SELECT count(*) FROM order_details) AS source_lines, attempted, rejected,
       attempted - rejected AS loaded, attempted - rejected AS read_back, passed,
       max(CASE WHEN passed THEN index_version END) OVER (ORDER BY index_version) AS alias_version
FROM loads
