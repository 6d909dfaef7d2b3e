SELECT source_table, column_name, rule, count(*) AS violations
FROM (
    SELECT source_table, column_name, unnest([
        CASE WHEN value ISNULL AND column_name NOT IN (
            'city', 'service_program', 'intake_date', 'home_city', 'hire_date', 'rejection_reason',
            'documentation_submitted_date', 'documentation_delay_days', 'resolved_date'
        ) THEN 'not_null' END,
        CASE WHEN source_table != 'care_workers' AND try_cast(value AS DOUBLE) < 0
            AND regexp_matches(column_name, '_(hours|rate|amount)$') THEN 'non_negative' END,
        CASE WHEN NOT list_contains(CASE column_name
            WHEN 'visit_status' THEN ['Completed', 'Cancelled', 'Missed']
            WHEN 'claim_status' THEN ['Approved', 'Rejected', 'Pending Review']
            WHEN 'exception_status' THEN ['Open', 'In Progress', 'Resolved']
            WHEN 'priority' THEN ['High', 'Medium', 'Low']
        END, value) THEN 'allowed_values' END,
        CASE WHEN length(value) > CASE
            WHEN suffix(column_name, '_name') THEN 255
            WHEN column_name IN (
                'city', 'home_city', 'service_program', 'service_type', 'rejection_reason') THEN 100
            WHEN suffix(column_name, '_type') THEN 50
            WHEN suffix(column_name, '_status') THEN 20
            WHEN column_name IN ('visit_id', 'claim_id', 'allocation_id') THEN 12
            WHEN suffix(column_name, '_id') OR column_name = 'priority' THEN 10
        END THEN 'max_length' END
    ]) AS rule
    FROM cells
)
WHERE rule NOTNULL
GROUP BY ALL
