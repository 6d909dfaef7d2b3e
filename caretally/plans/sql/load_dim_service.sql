SELECT service_type AS service_code, service_type AS service_name,
    if(count(row_no) > 0, 'export', 'updates') AS first_load
FROM visit_versions
WHERE service_type NOTNULL
GROUP BY service_type
