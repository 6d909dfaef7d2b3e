SELECT row_no, visit_id, worker_id, service_date, scheduled_hours, completed_hours,
    (completed_hours - 1.2 * scheduled_hours)::DECIMAL(8, 2) AS excess_hours
FROM service_visits
WHERE visit_status = 'Completed' AND excess_hours > 0
