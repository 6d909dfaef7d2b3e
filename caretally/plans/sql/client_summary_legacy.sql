SELECT client_id, client_name, city, service_program, count(v.visit_id) AS total_visits,
    sum(completed_hours) AS total_hours, sum(completed_hours * hourly_rate) AS total_billed,
    count(DISTINCT claim_id) AS total_claims,
    round(10 * sum(documentation_delay_days) / count(documentation_delay_days)) / 10 + 0
        AS avg_doc_delay_days
FROM current_clients
LEFT JOIN current_visits v USING (client_id)
LEFT JOIN current_claims USING (client_id)
WHERE coalesce(active_flag, true)
GROUP BY ALL
