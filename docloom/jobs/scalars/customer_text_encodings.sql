SELECT customer_id, CAST(strlen(company_name) AS INT) AS utf8_bytes,
       CAST(2 * length(regexp_replace(company_name, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS INT) AS utf16_bytes,
       hex(company_name) AS name_hex, unicode(nullif(company_name, '')) AS first_code,
       array_to_string(list_reverse(string_split(company_name, '')), '') AS reversed,
       CAST(length(regexp_extract(company_name, '^[^e]*e[^e]*e')) AS INT) AS second_e,
       coalesce('''' || replace(company_name, '''', '''''') || '''', 'NULL') AS quoted,
       nullif(fax, '') AS fax_or_null, coalesce(fax_or_null, phone, 'none') AS reach,
       CASE WHEN region_name IS NULL THEN 'no' ELSE 'yes' END AS has_region,
       CASE WHEN region_name IS NULL THEN 'unset' WHEN region_name = 'North' THEN 'north' ELSE 'other' END
           AS region_class
FROM customer_accounts
