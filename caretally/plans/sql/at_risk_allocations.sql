SELECT position, row_no, allocation_id, client_id, funder_id, allocated_amount,
    total_approved_spend, remaining_funding, utilization_pct, count(*) OVER () AS at_risk_count
FROM allocations_by_utilization
WHERE at_risk
