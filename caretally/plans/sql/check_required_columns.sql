WITH required AS (
    SELECT source_table, list_sort(list(DISTINCT column_name)) AS names
    FROM cells
    WHERE column_name NOT IN (
        'documentation_submitted_date', 'documentation_delay_days', 'rejection_reason',
        'submitted_late_flag', 'duplicate_candidate_flag', 'resolved_date')
    GROUP BY ALL
),
headers AS (
    SELECT *, [name FOR name IN names IF NOT list_contains(fields, name)] AS missing
    FROM split_lines JOIN required USING (source_table)
    WHERE line_no = 1
)
SELECT file_name, source_table, if(len(missing) > 0, 'FAIL', 'PASS') AS status,
    len(missing)::INT AS missing_count, nullif(array_to_string(missing, ','), '') AS missing_columns
FROM headers
