SELECT funder_id, funder_name, claim_status, rejection_reason, count(*) AS claim_count,
    sum(claim_amount)::DECIMAL(20, 2) AS total_claim_amount
FROM current_claims JOIN current_funders USING (funder_id)
WHERE claim_status = 'Rejected' OR rejection_reason NOTNULL
GROUP BY ALL
