SELECT p.client_id, client_name, city, service_program, count(visit_id) AS total_visits,
    sum(completed_hours)::DECIMAL(20, 1) AS total_hours,
    sum(completed_hours * hourly_rate)::DECIMAL(24, 3) AS total_billed,
    (SELECT count(*) FROM current_claims c WHERE c.client_id = p.client_id) AS total_claims,
    round(10 * sum(documentation_delay_days) / count(documentation_delay_days)) / 10 + 0
        AS avg_doc_delay_days
FROM current_clients p LEFT JOIN current_visits USING (client_id)
WHERE coalesce(active_flag, true)
GROUP BY p.client_id, client_name, city, service_program
