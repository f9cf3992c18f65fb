-- Every pair with its first fault.
SELECT *, action ->> '$.index._id' AS id,
       CASE
           WHEN json_type(action, '$.index._id') IS DISTINCT FROM 'VARCHAR' THEN 'bad_action'
           WHEN document IS NULL THEN 'bad_document'
           WHEN len(unknown_fields) > 0 THEN 'unknown_field'
           WHEN NOT (
               list_has_all(['NULL', 'OBJECT'], json_type(document, ['$.customer', '$.employee', '$.product']))
               AND list_has_all(['NULL', 'VARCHAR'], json_type(document, [
                   '$.id', '$.orderId', '$.orderDate', '$.customer.customerId', '$.customer.companyName',
                   '$.customer.contactName', '$.customer.country', '$.employee.firstName', '$.employee.lastName',
                   '$.employee.title', '$.product.productName', '$.product.categoryName']))
               AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(document, [
                   '$.employee.employeeId', '$.product.productId', '$.unitPrice', '$.quantity', '$.discount',
                   '$.lineSales']))
           ) THEN 'bad_value'
       END AS fault
FROM {{bulk_pairs}}
