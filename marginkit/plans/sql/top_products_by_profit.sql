-- The twenty most profitable products per formula version.
SELECT formula_version, CAST(rank AS INTEGER) AS rank, article_id, lines, net_profit_total FROM (
    SELECT formula_version, article_id, count(*) AS lines,
           CAST(sum(net_profit) AS DECIMAL(28,6)) AS net_profit_total,
           row_number() OVER (PARTITION BY formula_version ORDER BY sum(net_profit) DESC, article_id ASC) AS rank
    FROM net_margin_fact WHERE line_category <> 'DELIVERY'
    GROUP BY formula_version, article_id)
WHERE rank <= 20
