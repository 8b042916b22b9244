-- Typed warehouse names of mapped suppliers that resolve to no clean warehouse.
SELECT clean_supplier, warehouse_name, count(*) AS lines, CAST(sum(coalesce(line_quantity, 0)) AS BIGINT) AS units
FROM costable_sales WHERE line_category <> 'DELIVERY' AND clean_warehouse IS NULL
GROUP BY clean_supplier, warehouse_name
