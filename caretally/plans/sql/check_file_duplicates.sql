WITH headers AS (
    SELECT DISTINCT ON (file_name) file_name, source_table, fields AS header, [
        name FOR name IN [
            'visit_id', 'claim_id', 'client_id', 'worker_id', 'exception_id', 'allocation_id',
            'funder_id'
        ] IF list_contains(fields, name)
    ][1] AS checked_column
    FROM split_lines WHERE line_no = 1 ORDER BY line_id
),
records AS (
    SELECT file_name, if(
        checked_column ISNULL,
        list_resize(fields, len(header)),
        [fields[list_position(header, checked_column)]]
    ) AS compared
    FROM split_lines JOIN headers USING (file_name)
    WHERE line_no != 1 AND line_text != '' AND len(fields) <= len(header)
)
SELECT file_name, source_table, checked_column, count(compared) AS data_rows,
    count(compared) - count(DISTINCT compared) AS duplicate_rows,
    if(duplicate_rows > 0, 'FAIL', 'PASS') AS status
FROM headers LEFT JOIN records USING (file_name)
GROUP BY file_name, source_table, checked_column
