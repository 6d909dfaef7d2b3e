WITH demands(source_table, filled, quantity) AS (
    VALUES
        ('care_clients', ['client_id', 'client_name'], NULL),
        ('care_workers', ['worker_id', 'worker_name'], NULL),
        ('funders', ['funder_id', 'funder_name'], NULL),
        ('funding_allocations', ['allocation_id', 'client_id', 'funder_id'], 'allocated_amount'),
        ('service_visits',
            ['visit_id', 'client_id', 'worker_id', 'service_date'], 'scheduled_hours'),
        ('claims', ['claim_id', 'visit_id', 'claim_date'], 'claim_amount'),
        ('reconciliation_exceptions',
            ['exception_id', 'claim_id', 'exception_type', 'detected_date'], 'exception_amount')
),
judged AS (
    SELECT *, CASE
        WHEN value ISNULL AND (column_name IN filled OR column_name = quantity)
            THEN column_name || ':null'
        WHEN column_name = quantity AND try_cast(value AS DOUBLE) < 0
            THEN column_name || ':negative'
    END AS reason
    FROM cells JOIN demands USING (source_table)
)
SELECT source_table, row_no, max(value) FILTER (column_name = filled[1]) AS record_id,
    string_agg(reason, ',' ORDER BY reason) AS reasons
FROM judged
GROUP BY ALL
HAVING count(reason) > 0
