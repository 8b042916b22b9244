-- Margin quarantine by supplier and reason.
SELECT clean_supplier, quarantine_reason, count(*) AS lines,
       CAST(sum(revenue) AS DECIMAL(28,6)) AS revenue_total,
       CAST(sum(total_cost) AS DECIMAL(28,6)) AS total_cost_total
FROM margin_quarantine GROUP BY clean_supplier, quarantine_reason
