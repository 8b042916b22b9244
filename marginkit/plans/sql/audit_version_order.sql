-- Line-agreement rows whose financial margin is below the commercial margin.
SELECT order_number, invoice_number, supplier, clean_supplier, line_category, line_quantity, rebate_agreement_number, net_margin_pct, financial_net_margin_pct
FROM financial
WHERE net_margin_pct IS NOT NULL AND financial_net_margin_pct IS NOT NULL
  AND financial_net_margin_pct < net_margin_pct
