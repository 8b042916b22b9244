-- Part numbers whose percentage rebate finds no list price in force.
SELECT mspn, count(*) AS lines, count(*) FILTER (WHERE coalesce(max_rebate_amount, 0) > 0) AS amount_fallback_lines
FROM rebate_inputs WHERE coalesce(max_rebate_pct, 0) > 0 AND list_price IS NULL
GROUP BY mspn
