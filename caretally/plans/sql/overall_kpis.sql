SELECT count(DISTINCT visit_id) AS total_visits,
    count(DISTINCT visit_id) FILTER (visit_status = 'Completed') AS completed_visits,
    round(1000 * completed_visits / nullif(total_visits, 0)) / 10 AS completion_rate_pct,
    (SELECT sum(completed_hours)::DECIMAL(20, 1) FROM current_visits) AS total_hours,
    (SELECT sum(completed_hours * hourly_rate)::DECIMAL(24, 3) FROM current_visits) AS total_billed,
    count(DISTINCT claim_id) AS total_claims,
    round(1000 * count(DISTINCT claim_id) FILTER (claim_status = 'Approved')
        / nullif(total_claims, 0)) / 10 AS approval_rate_pct,
    count(exception_id) AS total_exceptions,
    sum(exception_amount)::DECIMAL(20, 2) AS total_exception_value,
    sum(completed_hours)::DECIMAL(20, 1) AS legacy_hours,
    sum(completed_hours * hourly_rate)::DECIMAL(24, 3) AS legacy_billed
FROM current_visits
LEFT JOIN current_claims USING (visit_id)
LEFT JOIN current_exceptions USING (claim_id)
