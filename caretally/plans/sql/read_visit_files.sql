WITH lines AS (FROM split_lines WHERE source_table = 'service_visits'),
shaped AS (
    SELECT d.line_id, d.file_name, [
        'visit_id', 'client_id', 'worker_id', 'service_date', 'service_type', 'scheduled_hours',
        'completed_hours', 'hourly_rate', 'visit_status', 'documentation_submitted_date',
        'documentation_delay_days'
    ] AS wanted, d.fields, h.fields AS header, CASE
        WHEN list_has_all(h.fields, wanted[:9]) IS NOT TRUE THEN 'missing_columns'
        WHEN len(d.fields) != len(h.fields) THEN 'malformed'
    END AS fault
    FROM lines d LEFT JOIN lines h ON h.file_name = d.file_name AND h.line_no = 1
    WHERE d.line_no != 1 AND d.line_text != ''
),
picked AS (
    SELECT *, [if(fault ISNULL, fields[list_position(header, n)], NULL) FOR n IN wanted] AS texts
    FROM shaped
),
readable AS (
    SELECT *, [
        if(regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?'), t, NULL) FOR t IN texts
    ] AS numbers, [
        if(regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(t AS DATE), NULL)
        FOR t IN texts
    ] AS dates
    FROM picked
),
typed AS (
    SELECT line_id, file_name, fault, texts, {
        visit_id: texts[1], client_id: texts[2], worker_id: texts[3], service_date: dates[4],
        service_type: texts[5], scheduled_hours: try_cast(numbers[6] AS DECIMAL(5, 1)),
        completed_hours: try_cast(numbers[7] AS DECIMAL(5, 1)),
        hourly_rate: try_cast(numbers[8] AS DECIMAL(6, 2)), visit_status: texts[9],
        documentation_submitted_date: dates[10],
        documentation_delay_days: try_cast(try_cast(numbers[11] AS DECIMAL(18, 0)) AS INT)
    } AS visit
    FROM readable
)
SELECT line_id, file_name, coalesce(fault, CASE
    WHEN list_count(map_values(visit::MAP(VARCHAR, VARCHAR))) < list_count(texts) THEN 'bad_value'
    ELSE 'ok'
END) AS outcome, visit.*
FROM typed
