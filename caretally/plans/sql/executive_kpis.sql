SELECT
    (SELECT count(*) FROM valid_visits) AS total_visits,
    (SELECT count(*) FROM valid_visits WHERE visit_status = 'Completed') AS completed_visits,
    (SELECT coalesce(sum(completed_hours), 0)::DECIMAL(20, 1) FROM valid_visits) AS completed_hours,
    coalesce(sum(claim_amount), 0)::DECIMAL(20, 2) AS total_claim_dollars,
    coalesce(sum(claim_amount) FILTER (claim_status = 'Approved'), 0)::DECIMAL(20, 2)
        AS approved_claim_dollars,
    coalesce(round_even(
        100000 * approved_claim_dollars / nullif(100 * total_claim_dollars, 0), 0
    ) / 10, 0) AS approval_rate,
    (SELECT count(*) FROM valid_exceptions WHERE exception_status IS DISTINCT FROM 'Resolved')
        AS open_exceptions,
    (SELECT coalesce(sum(exception_amount), 0)::DECIMAL(20, 2) FROM valid_exceptions
        WHERE exception_status IS DISTINCT FROM 'Resolved') AS open_exception_exposure,
    (SELECT count(*) FROM charged_allocations
        WHERE allocated_amount > 0 AND spend >= 0.9 * allocated_amount) AS funding_at_risk_count
FROM valid_claims
