SELECT worker_id, date_trunc('week', service_date)::DATE AS week_start, weekly_capacity_hours,
    sum(coalesce(completed_hours, 0))::DECIMAL(20, 1) AS weekly_completed_hours,
    (weekly_completed_hours - weekly_capacity_hours)::DECIMAL(20, 1) AS overtime_hours
FROM (SELECT DISTINCT ON (visit_id) * FROM visit_versions ORDER BY turn DESC)
JOIN current_workers USING (worker_id)
WHERE visit_status = 'Completed'
GROUP BY 1, 2, 3
HAVING overtime_hours > 0
