-- Each supplier's ten costed lines with the largest commercial loss.
SELECT clean_supplier, CAST(rank AS INTEGER) AS rank, order_number, invoice_number, net_profit, net_margin_pct FROM (
    SELECT *, row_number() OVER (PARTITION BY clean_supplier
                                 ORDER BY net_profit ASC, order_number ASC, invoice_number ASC) AS rank
    FROM costed WHERE line_category <> 'DELIVERY')
WHERE rank <= 10
