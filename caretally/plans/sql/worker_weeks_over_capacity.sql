SELECT worker_id, date_trunc('week', service_date)::DATE AS week_start, worker_name, worker_type,
    weekly_capacity_hours, sum(completed_hours)::DECIMAL(20, 1) AS weekly_completed_hours,
    (weekly_completed_hours - weekly_capacity_hours)::DECIMAL(20, 1) AS overtime_hours,
    -overtime_hours AS hours_remaining, 'OVER CAPACITY' AS capacity_status
FROM current_visits JOIN current_workers USING (worker_id)
WHERE visit_status = 'Completed'
GROUP BY 1, 2, 3, 4, 5
HAVING overtime_hours > 0
