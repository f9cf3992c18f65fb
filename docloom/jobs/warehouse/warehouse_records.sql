-- Every warehouse line with its fields and status. One letter per field gives its type; a dot is text.
WITH layouts(layout, types) AS (
    VALUES ('customer', 'KI.....BD....MTT.......T...D.'),
           ('product', 'K.I.....MB.SSM..FI.M...X.........DD.'),
           ('fact', 'KIIIKIII.TTSMMFFMMMMM..DDD')
), split AS (
    SELECT file_name, line_no, layout, types,
           CASE WHEN regexp_full_match(line_text || '|', '(("([^"]|"")*"|[^"|][^|]*|)\|)*') THEN [
               nullif(CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
               FOR cell IN regexp_extract_all(line_text || '|', '("(?:[^"]|"")*"|[^"|][^|]*|)\|', 1)
           ] END AS fields
    FROM warehouse_lines JOIN layouts USING (layout)
    WHERE NOT regexp_full_match(line_text, '[\t-\r\x85\pZ]*')
), checked AS (
    SELECT *, CASE WHEN len(fields) = len(types) THEN list_position(list_transform(fields, lambda cell, i:
               cell IS NULL OR CASE types[i]
                   WHEN 'K' THEN cell SIMILAR TO '-?\d+' AND try_cast(cell AS BIGINT) IS NOT NULL
                   WHEN 'I' THEN cell SIMILAR TO '-?\d+' AND try_cast(cell AS INT) IS NOT NULL
                   WHEN 'S' THEN cell SIMILAR TO '-?\d+' AND try_cast(cell AS SMALLINT) IS NOT NULL
                   WHEN 'T' THEN cell SIMILAR TO '-?\d+' AND try_cast(cell AS UTINYINT) IS NOT NULL
                   WHEN 'B' THEN cell IN ('0', '1')
                   WHEN 'F' THEN cell SIMILAR TO '-?\d+(\.\d+)?'
                   WHEN 'M' THEN cell SIMILAR TO '-?0*\d{1,15}(\.\d{1,4}0*)?'
                   WHEN 'D' THEN cell SIMILAR TO '\d{4}-\d\d-\d\d' AND cell
                       > '0001' AND try_cast(cell AS DATE) IS NOT NULL
                   WHEN 'X' THEN cell SIMILAR TO '([0-9A-Fa-f]{2})*'
                   ELSE TRUE
               END), FALSE) END AS bad_field
    FROM split
)
SELECT file_name, line_no, layout, bad_field,
       CASE WHEN len(fields) IS DISTINCT FROM len(types) THEN 'field_count'
            WHEN bad_field IS NOT NULL THEN 'bad_value' ELSE 'loaded' END AS status,
       CASE WHEN status = 'loaded' THEN fields END AS fields
FROM checked
