SELECT claim_id, c.client_id, c.funder_id, service_date, claim_amount, claim_status,
    if(count(allocation_id) = 0, 'no_allocation', 'outside_period') AS gap
FROM current_claims c
JOIN current_visits USING (visit_id)
LEFT JOIN current_allocations a ON a.client_id = c.client_id AND a.funder_id = c.funder_id
WHERE c.client_id NOTNULL AND c.funder_id NOTNULL
GROUP BY ALL
HAVING 0 = count(allocation_id) FILTER (
    (service_date < allocation_start_date OR service_date > allocation_end_date) IS NOT TRUE)
