WITH scoped AS (
    SELECT 'all' AS scope, * FROM current_allocations
    UNION ALL
    SELECT 'active', * FROM current_allocations SEMI JOIN current_funders USING (funder_id)
    WHERE allocation_end_date >= '2025-01-15'
),
fanned_out AS (
    SELECT scope, client_id, funder_id, allocated_amount, approved_hours,
        coalesce(sum(claim_amount), 0) AS total_claim_spend,
        coalesce(sum(completed_hours), 0) AS actual_hours
    FROM scoped
    LEFT JOIN (FROM current_claims WHERE claim_status = 'Approved') USING (client_id, funder_id)
    LEFT JOIN (FROM current_visits WHERE visit_status = 'Completed') USING (client_id)
    GROUP BY ALL
)
SELECT *, allocated_amount - total_claim_spend AS remaining_funding,
    round(100000 * total_claim_spend / nullif(100 * allocated_amount, 0)) / 10 AS utilization_pct,
    coalesce(utilization_pct >= 90, false) AS at_risk
FROM fanned_out
