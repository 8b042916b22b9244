-- Deduplicated terms with both a rate and an amount, and whether one staged row had both.
SELECT reference_id, rebate_agreement_number, max(rebate_pct) AS max_rebate_pct,
       max(rebate_amount) AS max_rebate_amount,
       bool_or(coalesce(rebate_pct, 0) > 0 AND coalesce(rebate_amount, 0) > 0) AS single_row_conflict
FROM stage_rebate_terms
GROUP BY reference_id, rebate_agreement_number
HAVING coalesce(max(rebate_pct), 0) > 0 AND coalesce(max(rebate_amount), 0) > 0
