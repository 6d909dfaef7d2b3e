SELECT *, (coalesce(resolved_date, DATE '2025-01-15') - detected_date)::INT AS days_open
FROM valid_exceptions
