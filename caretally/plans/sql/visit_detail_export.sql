SELECT row_no, visit_id, client_id, worker_id, service_date, service_type, visit_status,
    scheduled_hours, completed_hours, completed_hours - scheduled_hours AS hours_difference
FROM valid_visits
WHERE service_type = 'Wound Dressing'
