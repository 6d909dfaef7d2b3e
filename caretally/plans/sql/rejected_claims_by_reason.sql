SELECT funder_id, rejection_reason, count(*) AS rejection_count,
    sum(claim_amount)::DECIMAL(20, 2) AS rejected_amount
FROM valid_claims
WHERE claim_status = 'Rejected' AND funder_id NOTNULL AND rejection_reason NOTNULL
GROUP BY ALL
