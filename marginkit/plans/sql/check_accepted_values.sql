-- Fact rows whose formula version is outside the accepted list.
SELECT formula_version, count(*) AS n FROM net_margin_fact
WHERE formula_version IS NOT NULL AND formula_version NOT IN ('COMMERCIAL_V1', 'FINANCIAL_V1')
GROUP BY formula_version
