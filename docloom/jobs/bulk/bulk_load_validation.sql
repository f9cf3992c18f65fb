WITH files AS (
    SELECT file_name, count(*) FILTER (WHERE NOT regexp_full_match(line_text, '[\t-\r\x85\pZ]*')) AS lines
    FROM bulk_lines GROUP BY file_name
)
SELECT file_name, lines // 2 AS pairs, CAST(lines % 2 AS INT) AS unpaired,
       count(*) FILTER (WHERE fault = 'bad_action') AS bad_actions,
       count(*) FILTER (WHERE fault = 'bad_document') AS bad_documents,
       count(*) FILTER (WHERE fault = 'unknown_field') AS unknown_fields,
       count(*) FILTER (WHERE fault = 'bad_value') AS bad_values,
       count(line_no) FILTER (WHERE fault IS NULL) AS accepted,
       count(DISTINCT id) FILTER (WHERE fault IS NULL) AS distinct_ids,
       count(*) FILTER (WHERE fault IS NULL AND try_cast(document ->> 'lineSales' AS DOUBLE) > 0) AS positive_sales,
       lines > 0 AND lines % 2 = 0 AND count(fault) = 0 AS passed
FROM files LEFT JOIN {{checked_bulk_pairs}} USING (file_name)
GROUP BY file_name, lines
