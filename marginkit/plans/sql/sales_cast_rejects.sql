-- Part numbers and rim sizes that the lenient integer reading turns into NULL.
SELECT r.orderNumber AS order_number, r.invoiceNumber AS invoice_number, 'partNumber' AS column_name, r.partNumber AS raw_value
FROM raw_sales r
WHERE r.partNumber IS NOT NULL AND NOT coalesce(regexp_full_match(trim(r.partNumber, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT r.orderNumber, r.invoiceNumber, 'rimDiameter', r.rimDiameter
FROM raw_sales r
WHERE r.rimDiameter IS NOT NULL AND NOT coalesce(regexp_full_match(trim(r.rimDiameter, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
