SELECT * FROM (VALUES
    ('barcode', 'added', NULL, 'string', 'additive', 0, FALSE),
    ('feed_no', 'added', NULL, 'bigint', 'additive', 0, FALSE),
    ('updated_text', 'added', NULL, 'string', 'additive', 0, FALSE),
    ('description', 'removed', 'string', NULL, 'breaking', (SELECT count(description) FROM products), TRUE),
    ('catalog_xml', 'removed', 'string', NULL, 'breaking', (SELECT count(catalog_xml) FROM products), TRUE),
    ('reorder_level', 'retyped', 'bigint', 'int', 'lossy',
     (SELECT count(reorder_level) - count(try_cast(reorder_level AS INT)) FROM products), TRUE)
) AS changes(column_name, change_kind, old_type, new_type, impact, affected_rows, needs_reindex)
