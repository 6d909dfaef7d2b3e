SELECT funder_id, strftime(claim_date, '%Y-%m') AS month_label, count(*) AS claim_count,
    count(*) FILTER (days_over > 0) AS late_claims,
    coalesce(sum(claim_amount) FILTER (days_over > 0), 0)::DECIMAL(20, 2) AS late_amount,
    avg(days_over) FILTER (days_over > 0) AS avg_days_over,
    count(*) FILTER (days_over > 0 AND claim_status = 'Rejected') AS late_rejected,
    count(*) FILTER ((days_over > 0) != coalesce(submitted_late_flag, false)) AS flag_mismatches
FROM (
    SELECT c.*, claim_date - service_date - documentation_sla_days AS days_over
    FROM current_claims c
    JOIN current_visits USING (visit_id)
    JOIN current_funders USING (funder_id)
    WHERE documentation_sla_days NOTNULL
)
GROUP BY ALL
