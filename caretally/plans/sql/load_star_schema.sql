SELECT source_table, raw_rows - loadable_rows AS quarantined_rows, loaded_rows, (CASE source_table
    WHEN 'service_visits' THEN (
        SELECT coalesce(sum(completed_hours), 0)::DECIMAL(20, 2)
        FROM (SELECT DISTINCT ON (visit_id) * FROM loadable_visits ORDER BY row_no DESC))
    WHEN 'claims' THEN (
        SELECT coalesce(sum(claim_amount), 0)
        FROM (SELECT DISTINCT ON (claim_id) * FROM loadable_claims ORDER BY row_no DESC))
    WHEN 'reconciliation_exceptions' THEN (
        SELECT coalesce(sum(exception_amount), 0)
        FROM (SELECT DISTINCT ON (exception_id) * FROM loadable_exceptions ORDER BY row_no DESC))
    WHEN 'funding_allocations' THEN (
        SELECT coalesce(sum(allocated_amount), 0)
        FROM (SELECT DISTINCT ON (allocation_id) * FROM loadable_allocations ORDER BY row_no DESC))
END)::DECIMAL(20, 2) AS loaded_total
FROM source_sizes
