SELECT v.change_no AS visit_change_no, c.change_no AS claim_change_no, visit_id, claim_id,
    claim_amount, (claim_date - service_date)::INT AS days_to_claim
FROM valid_visit_changes v JOIN valid_claim_changes c USING (visit_id)
WHERE visit_status = 'Completed'
    AND c.changed_at BETWEEN v.changed_at AND v.changed_at + INTERVAL 720 HOURS
