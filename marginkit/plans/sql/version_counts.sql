-- Fact rows per formula version.
SELECT formula_version, count(*) AS n FROM net_margin_fact GROUP BY formula_version
