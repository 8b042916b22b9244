-- Row count and exact money totals per formula version.
SELECT formula_version, count(*) AS n,
       CAST(sum(revenue) AS DECIMAL(28,6)) AS revenue_total,
       CAST(sum(total_cost) AS DECIMAL(28,6)) AS total_cost_total,
       CAST(sum(net_profit) AS DECIMAL(28,6)) AS net_profit_total,
       CAST(sum(rebate_amount) AS DECIMAL(28,6)) AS rebate_total
FROM net_margin_fact GROUP BY formula_version
