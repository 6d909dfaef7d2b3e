WITH records AS (
    FROM current_visits WHERE visit_status = 'Completed'
    UNION ALL BY NAME FROM current_claims
    UNION ALL BY NAME FROM current_exceptions
)
SELECT 2024 AS year, m::INT AS month, count(service_date) AS total_visits,
    sum(completed_hours)::DECIMAL(20, 1) AS total_completed_hours,
    sum(completed_hours * hourly_rate)::DECIMAL(24, 3) AS total_billed_amount,
    count(claim_date) AS total_claims,
    count(*) FILTER (claim_status = 'Approved') AS approved_claims,
    sum(claim_amount)::DECIMAL(20, 2) AS total_claim_dollars,
    round(1000 * approved_claims / nullif(total_claims, 0)) / 10 AS approval_rate_pct,
    count(detected_date) AS exception_count
FROM generate_series(1, 12) AS all_months(m)
LEFT JOIN records ON make_date(2024, m, 1)
    = date_trunc('month', coalesce(service_date, claim_date, detected_date))
GROUP BY m
