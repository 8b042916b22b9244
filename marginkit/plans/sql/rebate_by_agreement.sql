-- Rebates earned per agreement and invoice month in the financial version.
SELECT rebate_agreement_number, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       count(*) AS lines, CAST(sum(coalesce(line_quantity, 0)) AS BIGINT) AS units,
       CAST(sum(rebate_amount) AS DECIMAL(28,6)) AS rebate_total
FROM net_margin_fact WHERE formula_version = 'FINANCIAL_V1' AND rebate_eligible = 'Yes'
GROUP BY ALL
