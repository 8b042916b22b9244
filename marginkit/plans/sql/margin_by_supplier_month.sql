-- Fact totals and margin by version, supplier and invoice month.
SELECT formula_version, clean_supplier, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       count(*) AS lines,
       CAST(sum(revenue) AS DECIMAL(28,6)) AS revenue_total,
       CAST(sum(total_cost) AS DECIMAL(28,6)) AS total_cost_total,
       CAST(sum(net_profit) AS DECIMAL(28,6)) AS net_profit_total,
       CASE WHEN sum(revenue) <> 0
            THEN CAST(CAST(sum(net_profit) AS DECIMAL(28,6)) AS DOUBLE) / CAST(CAST(sum(revenue) AS DECIMAL(28,6)) AS DOUBLE) * 100.0 END AS margin_pct
FROM net_margin_fact GROUP BY ALL
