-- Orphaned lines by raw supplier spelling.
SELECT supplier, count(*) AS lines,
       CAST(sum(coalesce(articles_total_sellout_price_excl_taxes_excl_discount, 0)) AS DECIMAL(28,6)) AS sellout_total,
       min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice
FROM orphan_quarantine GROUP BY supplier
