-- Costed non-delivery lines without a zone shipping fee.
SELECT clean_supplier, clean_warehouse, customer_fsa, count(*) AS lines,
       CAST(sum(coalesce(line_quantity, 0)) AS BIGINT) AS units
FROM shipping_costs WHERE line_category <> 'DELIVERY' AND supplier_delivery_fee_per_tyre IS NULL
GROUP BY clean_supplier, clean_warehouse, customer_fsa
