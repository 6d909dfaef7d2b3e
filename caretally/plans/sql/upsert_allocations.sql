SELECT * EXCLUDE (row_no), strftime(allocation_start_date, '%Y%m%d')::INT AS date_key
FROM current_allocations
