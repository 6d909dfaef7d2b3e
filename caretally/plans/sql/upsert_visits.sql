SELECT DISTINCT ON (visit_id)
    * EXCLUDE (row_no, change_no, changed_at, turn)
    REPLACE (arg_min(service_date, turn) OVER record AS service_date),
    strftime(v.service_date, '%Y%m%d')::INT AS date_key,
    CASE WHEN change_no ISNULL THEN 'export'
        WHEN count(row_no) OVER record > 0 THEN 'both' ELSE 'updates' END AS origin
FROM visit_versions v
WINDOW record AS (PARTITION BY visit_id)
ORDER BY turn DESC
