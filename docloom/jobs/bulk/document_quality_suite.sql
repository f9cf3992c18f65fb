WITH documents AS (
    SELECT document,
           json_type(document, '$.id') = 'VARCHAR'
               AND count(*) OVER (PARTITION BY json_type(document, '$.id'), document ->> '$.id') > 1 AS shares_id,
           [try_cast(CAST(value AS VARCHAR) AS DOUBLE)
            FOR value IN json_extract(document, ['$.unitPrice', '$.quantity', '$.discount', '$.lineSales'])] AS numbers
    FROM {{bulk_pairs}}
    WHERE document IS NOT NULL
), failures AS (
    SELECT count(*) AS checked,
           count(*) FILTER (WHERE shares_id) AS "id-is-unique",
           count(*) - count(document ->> '$.orderId') AS "order-id-required",
           count(*) - count(document ->> '$.product.productId') AS "product-id-required",
           count(*) FILTER (WHERE (numbers[1] >= 0) IS NOT TRUE) AS "unit-price-non-negative",
           count(*) FILTER (WHERE (numbers[2] > 0) IS NOT TRUE) AS "quantity-positive",
           count(*) FILTER (WHERE (numbers[3] BETWEEN 0 AND 1) IS NOT TRUE) AS "discount-range",
           count(*) FILTER (WHERE (numbers[4] >= 0) IS NOT TRUE) AS "line-sales-non-negative"
    FROM documents
)
SELECT test_name, checked, failed, failed = 0 AS passed
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (checked)) INTO NAME test_name VALUE failed)
