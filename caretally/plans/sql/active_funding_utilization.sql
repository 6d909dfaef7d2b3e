WITH used AS (
    SELECT *, (
        SELECT coalesce(sum(claim_amount), 0)::DECIMAL(20, 2) FROM current_claims c
        WHERE claim_status = 'Approved' AND c.client_id = a.client_id AND c.funder_id = a.funder_id
    ) AS spend, (
        SELECT coalesce(sum(completed_hours), 0)::DECIMAL(20, 1) FROM current_visits v
        WHERE visit_status = 'Completed' AND v.client_id = a.client_id
    ) AS actual_hours
    FROM current_allocations a JOIN current_funders USING (funder_id)
    WHERE allocation_end_date >= '2025-01-15'
)
SELECT allocation_id, client_id, funder_id, funder_name, funding_type, allocated_amount,
    spend AS total_claim_spend,
    round(100000 * spend / nullif(100 * allocated_amount, 0)) / 10 AS utilization_pct,
    (allocated_amount - spend)::DECIMAL(20, 2) AS remaining_funding, approved_hours, actual_hours,
    coalesce(utilization_pct >= 90, false) AS at_risk
FROM used
