SELECT DISTINCT ON (exception_id)
    * EXCLUDE (row_no, change_no, changed_at, turn)
    REPLACE (arg_min(detected_date, turn) OVER record AS detected_date),
    strftime(v.detected_date, '%Y%m%d')::INT AS date_key,
    CASE WHEN change_no ISNULL THEN 'export'
        WHEN count(row_no) OVER record > 0 THEN 'both' ELSE 'updates' END AS origin
FROM exception_versions v
WINDOW record AS (PARTITION BY exception_id)
ORDER BY turn DESC
