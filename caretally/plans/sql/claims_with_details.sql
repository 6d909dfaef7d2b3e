SELECT * EXCLUDE (service_date, documentation_delay_days),
    completed_hours - scheduled_hours AS hours_variance,
    coalesce(hours_variance / nullif(scheduled_hours, 0), 0) AS hours_variance_ratio
FROM detailed_claims
