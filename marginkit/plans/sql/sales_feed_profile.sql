-- NULL and distinct non-null value counts of every landed sales column.
SELECT 'articleId' AS column_name, count(*) - count(articleId) AS nulls, count(DISTINCT articleId) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'referenceId' AS column_name, count(*) - count(referenceId) AS nulls, count(DISTINCT referenceId) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'partNumber' AS column_name, count(*) - count(partNumber) AS nulls, count(DISTINCT partNumber) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'orderNumber' AS column_name, count(*) - count(orderNumber) AS nulls, count(DISTINCT orderNumber) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'invoiceNumber' AS column_name, count(*) - count(invoiceNumber) AS nulls, count(DISTINCT invoiceNumber) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'orderDate' AS column_name, count(*) - count(orderDate) AS nulls, count(DISTINCT orderDate) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'supplier' AS column_name, count(*) - count(supplier) AS nulls, count(DISTINCT supplier) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'invoiceDate' AS column_name, count(*) - count(invoiceDate) AS nulls, count(DISTINCT invoiceDate) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'articlesTotalSelloutPriceExclTaxesExclDiscount' AS column_name, count(*) - count(articlesTotalSelloutPriceExclTaxesExclDiscount) AS nulls, count(DISTINCT articlesTotalSelloutPriceExclTaxesExclDiscount) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'lineTotalDiscountExclTaxes' AS column_name, count(*) - count(lineTotalDiscountExclTaxes) AS nulls, count(DISTINCT lineTotalDiscountExclTaxes) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'deliveryFeeTotalExclTaxes' AS column_name, count(*) - count(deliveryFeeTotalExclTaxes) AS nulls, count(DISTINCT deliveryFeeTotalExclTaxes) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'supplierTotalBuyingPrice' AS column_name, count(*) - count(supplierTotalBuyingPrice) AS nulls, count(DISTINCT supplierTotalBuyingPrice) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'fittingSellinPrice' AS column_name, count(*) - count(fittingSellinPrice) AS nulls, count(DISTINCT fittingSellinPrice) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'lineCategory' AS column_name, count(*) - count(lineCategory) AS nulls, count(DISTINCT lineCategory) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'lineQuantity' AS column_name, count(*) - count(lineQuantity) AS nulls, count(DISTINCT lineQuantity) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'DeliveryShippingFeePerTireExclTaxes' AS column_name, count(*) - count(DeliveryShippingFeePerTireExclTaxes) AS nulls, count(DISTINCT DeliveryShippingFeePerTireExclTaxes) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'DeliveryContributionFeePerTireExclTaxes' AS column_name, count(*) - count(DeliveryContributionFeePerTireExclTaxes) AS nulls, count(DISTINCT DeliveryContributionFeePerTireExclTaxes) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'status' AS column_name, count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'customerPostalCode' AS column_name, count(*) - count(customerPostalCode) AS nulls, count(DISTINCT customerPostalCode) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'rimDiameter' AS column_name, count(*) - count(rimDiameter) AS nulls, count(DISTINCT rimDiameter) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'warehouseName' AS column_name, count(*) - count(warehouseName) AS nulls, count(DISTINCT warehouseName) AS distinct_values FROM raw_sales
UNION ALL
SELECT 'loadedAt' AS column_name, count(*) - count(loadedAt) AS nulls, count(DISTINCT loadedAt) AS distinct_values FROM raw_sales
