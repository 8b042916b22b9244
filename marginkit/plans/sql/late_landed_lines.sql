-- Lines per invoice month, and those landed 30 days or more after invoicing.
SELECT CAST(date_trunc('month', CAST(invoiceDate AS DATE)) AS DATE) AS invoice_month, count(*) AS lines,
       count(*) FILTER (WHERE loadedAt >= CAST(CAST(invoiceDate AS DATE) + INTERVAL 30 DAY AS TIMESTAMP)) AS late_lines
FROM raw_sales WHERE invoiceDate IS NOT NULL GROUP BY ALL
