WITH newest AS (SELECT DISTINCT ON (claim_id) * FROM claim_versions ORDER BY turn DESC),
charged AS (
    SELECT allocation_id, client_id, funder_id, allocated_amount, (
        SELECT sum(claim_amount)::DECIMAL(20, 2) FROM newest c
        WHERE claim_status = 'Approved' AND c.client_id = a.client_id AND c.funder_id = a.funder_id
    ) AS approved_spend, (
        SELECT coalesce(sum(claim_amount), 0) FROM current_claims c
        WHERE claim_status = 'Approved' AND c.client_id = a.client_id AND c.funder_id = a.funder_id
    ) AS exported_spend
    FROM current_allocations a
)
SELECT * EXCLUDE (exported_spend), 100 * approved_spend / allocated_amount AS utilization_pct,
    10 * exported_spend < 9 * allocated_amount AS newly_at_risk
FROM charged
WHERE allocated_amount > 0 AND approved_spend >= 0.9 * allocated_amount
