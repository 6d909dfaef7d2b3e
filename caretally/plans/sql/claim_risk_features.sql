SELECT row_no, claim_id, ln(1 + claim_amount) AS log_claim_amount,
    least(if(completed_hours > 0, claim_amount / completed_hours, 0), 100) AS claim_amount_per_hour,
    greatest(-100, least(100, coalesce(
        100 * (completed_hours - scheduled_hours) / nullif(scheduled_hours, 0), 0
    ))) AS hours_variance_pct,
    if(submitted_late_flag, 1, 0) AS has_late_submission,
    if(duplicate_candidate_flag, 1, 0) AS has_duplicate_flag,
    greatest(-100, least(100, coalesce(documentation_delay_days, 0))) AS doc_delay_days,
    coalesce(funding_type, 'Unknown') AS funding_type,
    coalesce(service_type, 'Unknown') AS service_type,
    if(claim_status = 'Rejected' OR duplicate_candidate_flag, 1, 0) AS is_high_risk_target
FROM detailed_claims
