WITH entries AS (
    SELECT DISTINCT feed_no, barcode, unit_price, regexp_extract(
        updated_text,
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(Z|[+-]\d\d:[0-5]\d)?)?$',
        ['on_day', 'at_time', 'zone']) AS parts
    FROM product_feed
), typed AS (
    SELECT *, CASE WHEN parts.zone = 'Z' THEN 0 WHEN parts.zone <> '' THEN
                   CAST(parts.zone[1:3] AS INT) * 60 + CAST(parts.zone[1] || parts.zone[5:6] AS INT) END
                       AS minutes_ahead,
           CASE WHEN coalesce(abs(minutes_ahead), 0) <= 1080 AND parts.on_day > '0001' THEN
                try_cast(trim(concat_ws(' ', parts.on_day, parts.at_time)) AS TIMESTAMP) END AS written
    FROM entries
)
SELECT feed_no, written - to_minutes(coalesce(minutes_ahead, 0)) AS updated_at, CAST(written AS DATE) AS written_date,
       CASE WHEN written IS NOT NULL THEN minutes_ahead END AS offset_minutes,
       CASE WHEN barcode SIMILAR TO '\d{1,18}' THEN CAST(barcode AS BIGINT) END AS barcode_number,
       CAST(unit_price AS VARCHAR) AS price_text
FROM typed
