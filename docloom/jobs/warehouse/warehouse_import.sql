SELECT file_name, line_no, layout, status, bad_field, CAST(fields[1] AS BIGINT) AS row_key, fields[label_at] AS label,
       CAST(fields[amount_at] AS DECIMAL(19, 4)) AS amount, CAST(fields[date_at] AS DATE) AS row_date
FROM {{warehouse_records}}
JOIN (VALUES ('customer', 7, 14, 9), ('product', 6, 14, 34), ('fact', 9, 19, 24))
    AS places(layout, label_at, amount_at, date_at) USING (layout)
