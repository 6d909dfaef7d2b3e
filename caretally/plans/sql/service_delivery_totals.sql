SELECT ['month_service', 'month', 'service', 'total'][grouping(month_label, service_type) + 1]
        AS level,
    month_label, service_type, count(*) AS visit_count,
    coalesce(sum(scheduled_hours), 0)::DECIMAL(20, 1) AS scheduled_hours,
    coalesce(sum(completed_hours), 0)::DECIMAL(20, 1) AS completed_hours,
    coalesce(sum(coalesce(completed_hours, 0) - scheduled_hours), 0)::DECIMAL(20, 1)
        AS hours_difference
FROM (SELECT *, strftime(service_date, '%Y-%m') AS month_label FROM valid_visits)
GROUP BY CUBE (month_label, service_type)
