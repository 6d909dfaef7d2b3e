SELECT * RENAME (spend AS total_approved_spend),
    (allocated_amount - spend)::DECIMAL(20, 2) AS remaining_funding,
    coalesce(100 * spend / nullif(allocated_amount, 0), 0) AS utilization_pct,
    allocated_amount > 0 AND spend >= 0.9 * allocated_amount AS at_risk
FROM charged_allocations
