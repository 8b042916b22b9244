-- Supplier shipping costs by supplier and customer postal zone.
SELECT clean_supplier, customer_fsa, count(*) AS lines, CAST(sum(coalesce(line_quantity, 0)) AS BIGINT) AS units,
       CAST(sum(base_shipping_cost) AS DECIMAL(28,6)) AS base_shipping_total,
       CAST(sum(supplier_delivery_fee) AS DECIMAL(28,6)) AS zone_fee_total
FROM shipping_costs GROUP BY clean_supplier, customer_fsa
