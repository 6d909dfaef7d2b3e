SELECT worker_id, worker_name, worker_type, weekly_capacity_hours,
    date_trunc('week', service_date)::DATE AS week_start,
    sum(coalesce(completed_hours, 0))::DECIMAL(20, 1) AS weekly_completed_hours,
    coalesce(round_even(
        10000 * weekly_completed_hours / nullif(10 * weekly_capacity_hours, 0), 0
    ) / 10, 0) + 0 AS capacity_utilization_pct
FROM valid_visits JOIN current_workers USING (worker_id)
WHERE visit_status = 'Completed'
GROUP BY 1, 2, 3, 4, 5
HAVING weekly_completed_hours > weekly_capacity_hours
