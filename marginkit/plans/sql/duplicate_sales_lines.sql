-- Groups of landed sales rows equal in every column but the landing stamp.
SELECT orderNumber AS order_number, invoiceNumber AS invoice_number, count(*) AS copies,
       count(DISTINCT loadedAt) AS loads
FROM raw_sales
GROUP BY articleId, referenceId, partNumber, orderNumber, invoiceNumber, orderDate, supplier, invoiceDate,
         articlesTotalSelloutPriceExclTaxesExclDiscount, lineTotalDiscountExclTaxes, deliveryFeeTotalExclTaxes,
         supplierTotalBuyingPrice, fittingSellinPrice, lineCategory, lineQuantity,
         DeliveryShippingFeePerTireExclTaxes, DeliveryContributionFeePerTireExclTaxes, status,
         customerPostalCode, rimDiameter, warehouseName
HAVING count(*) > 1
