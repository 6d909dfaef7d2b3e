WITH checked AS (
    SELECT *, unnest(list_intersect(fields, [
        'intake_date', 'hire_date', 'allocation_start_date', 'allocation_end_date', 'service_date',
        'claim_date', 'detected_date'
    ])) AS column_name
    FROM split_lines
    WHERE line_no = 1
),
dates AS (
    SELECT h.source_table, column_name, h.file_name,
        d.fields[list_position(h.fields, column_name)] AS written,
        written IS DISTINCT FROM try_cast(written AS DATE)::VARCHAR AS unreadable
    FROM checked h
    LEFT JOIN split_lines d ON d.file_name = h.file_name AND d.line_no != 1 AND d.line_text != ''
        AND len(d.fields) = len(h.fields)
)
SELECT source_table, column_name, count(written) AS filled_values,
    count(*) FILTER (unreadable) AS unreadable_values,
    count(DISTINCT file_name) FILTER (unreadable) AS affected_files,
    if(bool_or(unreadable), 'WARN', 'PASS') AS status
FROM dates
GROUP BY ALL
