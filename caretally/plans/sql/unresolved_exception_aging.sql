SELECT * EXCLUDE (row_no, end_date), (end_date - detected_date)::INT AS days_open,
    CASE WHEN resolved_date NOTNULL THEN 'Resolved' WHEN days_open > 60 THEN 'Critical'
        WHEN days_open > 30 THEN 'Aging' ELSE 'Recent' END AS aging_category,
    day(age(end_date, detected_date))::INT AS legacy_days
FROM (SELECT *, coalesce(resolved_date, DATE '2025-01-15') AS end_date FROM current_exceptions)
WHERE exception_status != 'Resolved'
