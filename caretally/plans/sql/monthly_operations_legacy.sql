WITH fanned_out AS (
    SELECT unnest(if(v.visit_id NOTNULL, ['all_days', 'visit_days'], ['all_days'])) AS scope,
        strftime(d, '%-m/%Y') AS month_label, v.visit_id, completed_hours, hourly_rate, c.claim_id,
        claim_status, claim_amount, exception_id
    FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS calendar(d)
    LEFT JOIN (FROM current_visits WHERE visit_status = 'Completed') v ON service_date = d
    LEFT JOIN current_claims c ON claim_date = d
    LEFT JOIN current_exceptions ON detected_date = d
)
SELECT scope, month_label, count(DISTINCT visit_id) AS total_visits,
    sum(completed_hours) AS completed_hours,
    coalesce(sum(completed_hours * hourly_rate), if(scope = 'visit_days', 0, NULL))
        AS billed_amount,
    count(DISTINCT claim_id) AS total_claims,
    count(DISTINCT claim_id) FILTER (claim_status = 'Approved') AS approved_claims,
    coalesce(sum(claim_amount), if(scope = 'visit_days', 0, NULL)) AS claim_dollars,
    round(1000 * approved_claims / nullif(total_claims, 0)) / 10 AS approval_rate_pct,
    count(DISTINCT exception_id) AS exception_count
FROM fanned_out
GROUP BY scope, month_label
