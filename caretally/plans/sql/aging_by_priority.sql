SELECT priority, coalesce(list_position(['High', 'Medium'], priority), 3) AS priority_order,
    count(*) AS open_exceptions, sum(exception_amount)::DECIMAL(20, 2) AS total_exposure,
    round(10 * sum(true_age) / count(*)) / 10 AS avg_days_open, max(true_age)::INT AS max_days_open,
    round(10 * sum(legacy_age) / count(*)) / 10 AS legacy_avg_days,
    max(legacy_age)::INT AS legacy_max_days
FROM (
    SELECT *, DATE '2025-01-15' - detected_date AS true_age,
        day(age(DATE '2025-01-15', detected_date)) AS legacy_age
    FROM current_exceptions
)
WHERE exception_status != 'Resolved'
GROUP BY priority
