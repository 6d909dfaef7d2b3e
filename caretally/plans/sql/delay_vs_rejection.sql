SELECT documentation_delay_days,
    count(DISTINCT visit_id) AS visit_count, count(*) AS visit_claim_rows,
    count(claim_id) AS claim_count, count(*) FILTER (claim_status = 'Rejected') AS rejected_claims,
    round(1000 * rejected_claims / nullif(claim_count, 0)) / 10 AS rejection_rate_pct
FROM current_visits LEFT JOIN current_claims USING (visit_id)
WHERE visit_status = 'Completed' AND documentation_delay_days > 0
GROUP BY 1
