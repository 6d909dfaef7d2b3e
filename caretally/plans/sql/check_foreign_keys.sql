WITH mentions AS (
    SELECT c.source_table, c.column_name, CASE WHEN NOT EXISTS (
        FROM cells p
        WHERE p.source_table = o.source_table AND p.column_name = o.column_name
            AND p.value = c.value
    ) THEN c.value END AS orphan
    FROM cells c
    JOIN own_ids o ON o.column_name = c.column_name AND o.source_table != c.source_table
)
SELECT source_table, column_name, if(count(orphan) > 0, 'FAIL', 'PASS') AS status,
    count(DISTINCT orphan) AS orphan_ids, count(orphan) AS orphan_rows,
    array_to_string(list_sort(list(DISTINCT orphan) FILTER (orphan NOTNULL))[:5], ',') AS examples
FROM mentions
GROUP BY ALL
