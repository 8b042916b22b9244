-- Rebate terms that can never pay, with the reason.
SELECT reference_id, rebate_agreement_number, 'agreement_missing' AS reason
FROM dedup_rebate_terms t
WHERE NOT EXISTS (SELECT 1 FROM stage_rebate_agreements a WHERE a.agreement_number = t.rebate_agreement_number)
UNION ALL
SELECT reference_id, rebate_agreement_number, 'reference_unused'
FROM dedup_rebate_terms t
WHERE NOT EXISTS (SELECT 1 FROM stage_sales s WHERE s.reference_id = t.reference_id)
