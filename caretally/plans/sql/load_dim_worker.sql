SELECT DISTINCT ON (worker_id)
    * EXCLUDE (row_no) REPLACE (coalesce(active_flag, true) AS active_flag)
FROM loadable_workers
ORDER BY row_no DESC
