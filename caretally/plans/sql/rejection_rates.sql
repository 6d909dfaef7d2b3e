SELECT funder_id, funder_name, rejection_reason, count(*) AS rejected_claims,
    sum(claim_amount)::DECIMAL(20, 2) AS rejected_amount, funder_claims,
    round(1000 * rejected_claims / funder_claims) / 10 AS rejection_rate_pct
FROM (SELECT *, count(*) OVER (PARTITION BY funder_id) AS funder_claims FROM current_claims)
JOIN current_funders USING (funder_id)
WHERE claim_status = 'Rejected'
GROUP BY funder_id, funder_name, rejection_reason, funder_claims
