-- Staged rebate terms that set both a rate and a fixed amount.
SELECT * FROM stage_rebate_terms
WHERE coalesce(rebate_pct, 0) > 0 AND coalesce(rebate_amount, 0) > 0
