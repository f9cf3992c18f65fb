SELECT file_name, line_no, unnest(unknown_fields) AS field_path FROM {{bulk_pairs}}
