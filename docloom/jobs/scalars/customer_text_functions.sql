SELECT customer_id, trim(contact_name, ' ') AS contact, upper(replace(contact, 'ß', 'SS')) AS contact_upper,
       lower(country) AS country_lower, CAST(length(rtrim(contact_name, ' ')) AS INT) AS contact_length,
       CAST(strpos(contact, ' ') AS INT) AS space_at, string_split(contact, ' ')[1] AS given_name,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(contact_title, ' ')],
           ' ') AS title_caps,
       replace(address, chr(10), ', ') AS address_line,
       replace(regexp_replace(phone, '[() ]', '', 'g'), '.', '-') AS phone_plain,
       lpad(postal_code, 8, '0') AS postal_padded, rpad(company_name, 12, '.') AS short_name,
       '****' || right(phone, 4) AS phone_masked, concat_ws(', ', city, region_name, country) AS place
FROM customer_accounts
