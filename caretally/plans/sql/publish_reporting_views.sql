SELECT 'vw_monthly_operations' AS view_name, count(*) AS row_count
FROM monthly_operations_legacy WHERE scope = 'all_days'
UNION ALL SELECT 'vw_funding_utilization', count(*)
FROM funding_utilization_legacy WHERE scope = 'active'
UNION ALL SELECT 'vw_at_risk_funding', count(*)
FROM funding_utilization_legacy WHERE scope = 'active' AND at_risk
UNION ALL SELECT 'vw_claims_rejection_by_funder', count(*) FROM rejection_breakdown
UNION ALL SELECT 'vw_aging_exceptions', count(*) FROM unresolved_exception_aging
UNION ALL SELECT 'vw_worker_capacity_violations', count(*) FROM worker_weeks_over_capacity
UNION ALL SELECT 'vw_doc_delay_analysis', count(*) FROM doc_delay_rejection_daily
UNION ALL SELECT 'vw_duplicate_claim_risk', count(*) FROM duplicate_candidates
UNION ALL SELECT 'vw_client_service_summary', count(*) FROM client_summary_legacy
