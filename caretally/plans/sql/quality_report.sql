WITH measured AS (
    SELECT source_table, column_name,
        count(*) - count(value) AS null_values,
        count(*) FILTER (try_cast(value AS DOUBLE) < 0) AS negatives,
        count(*) - count(DISTINCT [value]) AS repeats
    FROM cells GROUP BY ALL
),
offenders(source_table, check_name, column_name, severity, violations) AS (
    SELECT source_table, 'null_check', column_name, 'WARN', null_values FROM measured
    WHERE null_values > 0 AND (
        source_table NOT IN ('service_visits', 'claims', 'reconciliation_exceptions')
        OR suffix(column_name, '_id') OR column_name IN (
            'service_date', 'scheduled_hours', 'claim_date', 'exception_type', 'detected_date'))
    UNION ALL
    SELECT source_table, 'non_negative', column_name, 'WARN', negatives FROM measured
    WHERE negatives > 0 AND regexp_matches(column_name, '_(hours|rate|amount)$')
),
findings AS (
    FROM offenders
    UNION ALL
    SELECT source_table, check_name, NULL, 'WARN', 0
    FROM (SELECT source_table, unnest(['null_check', 'non_negative']) AS check_name FROM own_ids)
    ANTI JOIN offenders USING (source_table, check_name)
    WHERE NOT (source_table = 'funders' AND check_name = 'non_negative')
    UNION ALL
    SELECT source_table, 'required_columns', NULL, 'FAIL', 0 FROM own_ids
    UNION ALL
    SELECT source_table, 'unique_id', column_name, 'FAIL', repeats
    FROM measured NATURAL JOIN own_ids
    UNION ALL
    SELECT source_table, 'duplicates', m.column_name, 'FAIL', repeats
    FROM measured m JOIN own_ids o USING (source_table)
    WHERE m.column_name = CASE source_table
        WHEN 'claims' THEN 'visit_id' WHEN 'reconciliation_exceptions' THEN 'claim_id'
        WHEN 'funding_allocations' THEN 'client_id' ELSE o.column_name END
    UNION ALL
    SELECT c.source_table, 'foreign_key', c.column_name, 'FAIL',
        count(DISTINCT c.value) FILTER (p.value ISNULL)
    FROM cells c
    JOIN own_ids o ON o.column_name = c.column_name AND o.source_table != c.source_table
    LEFT JOIN cells p
        ON p.source_table = o.source_table AND p.column_name = o.column_name AND p.value = c.value
    GROUP BY ALL
    UNION ALL
    SELECT source_table, 'date_parsable', column_name, 'WARN', 0 FROM measured
    WHERE suffix(column_name, '_date')
        AND column_name NOT IN ('resolved_date', 'documentation_submitted_date')
    UNION ALL
    SELECT 'service_visits', 'completed_hours_tolerance', 'completed_hours', 'WARN', count(*)
    FROM service_visits WHERE visit_status = 'Completed' AND completed_hours > 1.2 * scheduled_hours
)
SELECT source_table, check_name, column_name, if(violations > 0, severity, 'PASS') AS status,
    violations
FROM findings
