SELECT strftime(coalesce(service_date, claim_date, detected_date), '%Y-%m') AS month_label,
    count(service_date) AS total_visits,
    coalesce(sum(completed_hours), 0)::DECIMAL(20, 1) AS completed_hours,
    coalesce(sum(claim_amount), 0)::DECIMAL(20, 2) AS claim_dollars,
    coalesce(round_even(
        100000 * sum(claim_amount) FILTER (claim_status = 'Approved')
        / nullif(100 * claim_dollars, 0), 0
    ) / 10, 0) AS approval_rate,
    count(detected_date) AS exception_count,
    coalesce(sum(exception_amount), 0)::DECIMAL(20, 2) AS exception_amount,
    coalesce(count(*) FILTER (documentation_delay_days > 0) / nullif(total_visits, 0), 0)
        AS doc_delay_rate
FROM (FROM valid_visits UNION ALL BY NAME FROM valid_claims UNION ALL BY NAME FROM valid_exceptions)
GROUP BY month_label
