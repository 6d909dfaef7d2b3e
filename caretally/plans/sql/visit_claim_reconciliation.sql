WITH compared AS (
    SELECT visit_id, count(v.row_no) AS visit_rows, any_value(visit_status) AS status,
        count(claim_id) AS claim_count,
        coalesce(sum(claim_amount), 0)::DECIMAL(20, 2) AS claimed_amount,
        any_value(round(completed_hours * hourly_rate, 2))::DECIMAL(20, 2) AS expected_amount
    FROM current_visits v
    FULL JOIN (FROM current_claims WHERE claim_status IS DISTINCT FROM 'Rejected') USING (visit_id)
    GROUP BY ALL
)
SELECT visit_id, CASE
    WHEN visit_rows = 0 THEN 'no_visit'
    WHEN claim_count > 0 AND status IS DISTINCT FROM 'Completed' THEN 'not_completed'
    WHEN claim_count = 0 AND status = 'Completed' THEN 'unbilled'
    WHEN claim_count >= 2 THEN 'multiple_claims'
    WHEN claim_count = 1 AND claimed_amount IS DISTINCT FROM expected_amount THEN 'amount_differs'
END AS finding, claim_count, claimed_amount, expected_amount
FROM compared
WHERE finding NOTNULL
