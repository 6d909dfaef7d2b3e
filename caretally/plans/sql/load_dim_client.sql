SELECT * EXCLUDE (row_no) REPLACE (coalesce(active_flag, true) AS active_flag) FROM current_clients
