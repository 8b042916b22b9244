-- Lookup keys with more than one row, and fee keys whose rim bands overlap.
SELECT 'stage_supplier_mapping' AS lookup, messy_sales_name AS key_text, count(*) AS n
FROM stage_supplier_mapping WHERE messy_sales_name IS NOT NULL GROUP BY messy_sales_name HAVING count(*) > 1
UNION ALL
SELECT 'stage_supplier_rates', clean_supplier, count(*)
FROM stage_supplier_rates WHERE clean_supplier IS NOT NULL GROUP BY clean_supplier HAVING count(*) > 1
UNION ALL
SELECT 'stage_warehouse_mapping', clean_supplier || '|' || warehouse_name, count(*)
FROM stage_warehouse_mapping WHERE clean_supplier IS NOT NULL AND warehouse_name IS NOT NULL
GROUP BY clean_supplier, warehouse_name HAVING count(*) > 1
UNION ALL
SELECT 'stage_rebate_agreements', agreement_number, count(*)
FROM stage_rebate_agreements WHERE agreement_number IS NOT NULL GROUP BY agreement_number HAVING count(*) > 1
UNION ALL
SELECT 'rebate_dictionary', CAST(reference_id AS VARCHAR), count(*)
FROM rebate_dictionary WHERE reference_id IS NOT NULL GROUP BY reference_id HAVING count(*) > 1
UNION ALL
SELECT 'dedup_shipping_fees', k.clean_supplier || '|' || k.warehouse || '|' || k.fsa, k.n
FROM (
    SELECT clean_supplier, warehouse, fsa, count(*) AS n
    FROM dedup_shipping_fees
    WHERE clean_supplier IS NOT NULL AND warehouse IS NOT NULL AND fsa IS NOT NULL
    GROUP BY clean_supplier, warehouse, fsa
) k
WHERE EXISTS (
    SELECT 1 FROM dedup_shipping_fees f JOIN dedup_shipping_fees g
      ON g.clean_supplier = f.clean_supplier AND g.warehouse = f.warehouse AND g.fsa = f.fsa
    WHERE f.clean_supplier = k.clean_supplier AND f.warehouse = k.warehouse AND f.fsa = k.fsa
      AND (g.rim_min, g.rim_max) <> (f.rim_min, f.rim_max)
      AND g.rim_min <= f.rim_max AND f.rim_min <= g.rim_max)
