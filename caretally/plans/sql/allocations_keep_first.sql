SELECT DISTINCT ON (allocation_id)
    *, count(*) OVER (PARTITION BY allocation_id) - 1 AS dropped_rows
FROM funding_allocations
ORDER BY row_no
