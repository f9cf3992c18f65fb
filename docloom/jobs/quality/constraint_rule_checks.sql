WITH outcomes(table_name, column_name, rule_name, checked, filled, failed) AS (
    SELECT 'order_details', 'unit_price', 'non_negative', count(*), count(unit_price), count(*) FILTER (unit_price < 0)
    FROM order_details
    UNION ALL SELECT 'order_details', 'quantity', 'positive', count(*), count(quantity), count(*) FILTER (quantity <= 0)
    FROM order_details
    UNION ALL SELECT 'order_details', 'discount', 'zero_to_one', count(*), count(discount),
                     count(*) FILTER (discount NOT BETWEEN 0 AND 1) FROM order_details
    UNION ALL SELECT 'products', 'unit_price', 'non_negative', count(*), count(unit_price),
                     count(*) FILTER (unit_price < 0) FROM products
    UNION ALL SELECT 'products', 'units_in_stock', 'non_negative', count(*), count(units_in_stock),
                     count(*) FILTER (units_in_stock < 0) FROM products
    UNION ALL SELECT 'products', 'units_on_order', 'non_negative', count(*), count(units_on_order),
                     count(*) FILTER (units_on_order < 0) FROM products
    UNION ALL SELECT 'products', 'reorder_level', 'non_negative', count(*), count(reorder_level),
                     count(*) FILTER (reorder_level < 0) FROM products
    UNION ALL SELECT 'products', 'discontinued', 'accepted_values', count(*), count(discontinued),
                     count(*) FILTER (discontinued NOT IN ('0', '1')) FROM products
    UNION ALL SELECT 'customer_accounts', 'customer_id', 'non_blank', count(*), count(customer_id),
                     count(*) FILTER (coalesce(customer_id, '') SIMILAR TO '[\t-\r\x85\pZ]*') FROM customer_accounts
    UNION ALL SELECT 'customer_accounts', 'company_name', 'required', count(*), count(company_name),
                     count(*) FILTER (coalesce(company_name, '') = '') FROM customer_accounts
    UNION ALL SELECT 'customer_accounts', 'company_name', 'max_length', count(*), count(company_name),
                     count(*) FILTER (length(company_name) > 256) FROM customer_accounts
    UNION ALL SELECT 'product_feed', 'product_name', 'required', count(*), count(product_name),
                     count(*) FILTER (coalesce(product_name, '') = '') FROM product_feed
    UNION ALL SELECT 'product_feed', 'barcode', 'pattern', count(*), count(barcode),
                     count(*) FILTER (barcode NOT SIMILAR TO '\d{13}') FROM product_feed
)
SELECT table_name, column_name, rule_name, checked, checked - filled AS null_count, failed FROM outcomes
