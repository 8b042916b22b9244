-- Costed non-delivery lines with zero revenue.
SELECT order_number, invoice_number, supplier, clean_supplier, line_category, line_quantity, total_cost, net_margin_pct FROM costed
WHERE line_category <> 'DELIVERY' AND revenue = 0
