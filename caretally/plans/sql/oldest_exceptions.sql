SELECT (row_number() OVER (ORDER BY days_open DESC, exception_id, row_no))::INT AS position, *
FROM (
    SELECT row_no, exception_id, claim_id, exception_type, priority, exception_amount,
        exception_status,
        (coalesce(resolved_date, DATE '2025-01-15') - detected_date)::INT AS days_open
    FROM valid_exceptions
)
QUALIFY position <= 100
