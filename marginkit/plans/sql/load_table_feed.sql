-- The landed sales table restricted to the required raw columns.
SELECT articleId, referenceId, partNumber, orderNumber, invoiceNumber, orderDate, supplier, invoiceDate,
       articlesTotalSelloutPriceExclTaxesExclDiscount, lineTotalDiscountExclTaxes, deliveryFeeTotalExclTaxes,
       supplierTotalBuyingPrice, fittingSellinPrice, lineCategory, lineQuantity,
       DeliveryShippingFeePerTireExclTaxes, DeliveryContributionFeePerTireExclTaxes, status,
       customerPostalCode, rimDiameter, warehouseName
FROM raw_sales
