SELECT d::DATE AS backlog_date, count(*) FILTER (detected_date = d) AS detected_count,
    count(*) FILTER (resolved_date = d) AS resolved_count,
    count(exception_id) FILTER (resolved_date ISNULL OR resolved_date > d) AS open_count,
    coalesce(sum(exception_amount) FILTER (resolved_date ISNULL OR resolved_date > d), 0)
        ::DECIMAL(20, 2) AS open_exposure
FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS calendar(d)
LEFT JOIN (FROM current_exceptions WHERE (resolved_date < detected_date) IS NOT TRUE)
    ON detected_date <= d
GROUP BY d
