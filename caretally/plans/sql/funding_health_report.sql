SELECT funder_id, count(*) AS allocations, sum(allocated_amount)::DECIMAL(20, 2) AS allocated,
    sum(spend)::DECIMAL(20, 2) AS approved_spend,
    (allocated - approved_spend)::DECIMAL(20, 2) AS remaining,
    coalesce(round_even(100000 * approved_spend / nullif(100 * allocated, 0), 0) / 10, 0)
        AS utilization_pct,
    count(*) FILTER (allocated_amount > 0 AND spend >= 0.9 * allocated_amount)
        AS at_risk_allocations
FROM charged_allocations
GROUP BY funder_id
