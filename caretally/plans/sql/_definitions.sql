WITH
valid_clients AS (FROM care_clients WHERE client_id NOTNULL AND client_name NOTNULL),
valid_workers AS (FROM care_workers WHERE worker_id NOTNULL AND worker_name NOTNULL),
valid_funders AS (FROM funders WHERE funder_id NOTNULL AND funder_name NOTNULL),
valid_allocations AS (
    FROM funding_allocations
    WHERE allocation_id NOTNULL AND client_id NOTNULL AND funder_id NOTNULL
        AND allocated_amount >= 0
),
valid_visits AS (
    FROM service_visits
    WHERE visit_id NOTNULL AND client_id NOTNULL AND worker_id NOTNULL AND service_date NOTNULL
        AND scheduled_hours >= 0
),
valid_claims AS (
    FROM claims
    WHERE claim_id NOTNULL AND visit_id NOTNULL AND claim_date NOTNULL AND claim_amount >= 0
),
valid_exceptions AS (
    FROM reconciliation_exceptions
    WHERE exception_id NOTNULL AND claim_id NOTNULL AND exception_type NOTNULL
        AND detected_date NOTNULL AND exception_amount >= 0
),
valid_visit_changes AS (
    SELECT DISTINCT * FROM visit_updates
    WHERE visit_id NOTNULL AND client_id NOTNULL AND worker_id NOTNULL AND service_date NOTNULL
        AND scheduled_hours >= 0
),
valid_claim_changes AS (
    SELECT DISTINCT * FROM claim_updates
    WHERE claim_id NOTNULL AND visit_id NOTNULL AND claim_date NOTNULL AND claim_amount >= 0
),
valid_exception_changes AS (
    SELECT DISTINCT * FROM exception_updates
    WHERE exception_id NOTNULL AND claim_id NOTNULL AND exception_type NOTNULL
        AND detected_date NOTNULL AND exception_amount >= 0
),
current_clients AS (SELECT DISTINCT ON (client_id) * FROM valid_clients ORDER BY row_no DESC),
current_workers AS (SELECT DISTINCT ON (worker_id) * FROM valid_workers ORDER BY row_no DESC),
current_funders AS (SELECT DISTINCT ON (funder_id) * FROM valid_funders ORDER BY row_no DESC),
current_allocations AS (
    SELECT DISTINCT ON (allocation_id) * FROM valid_allocations ORDER BY row_no DESC
),
current_visits AS (SELECT DISTINCT ON (visit_id) * FROM valid_visits ORDER BY row_no DESC),
current_claims AS (SELECT DISTINCT ON (claim_id) * FROM valid_claims ORDER BY row_no DESC),
current_exceptions AS (
    SELECT DISTINCT ON (exception_id) * FROM valid_exceptions ORDER BY row_no DESC
),
visit_versions AS (
    SELECT *, row_number() OVER (ORDER BY change_no NULLS FIRST, row_no) AS turn
    FROM (FROM valid_visits UNION ALL BY NAME FROM valid_visit_changes)
),
claim_versions AS (
    SELECT *, row_number() OVER (ORDER BY change_no NULLS FIRST, row_no) AS turn
    FROM (FROM valid_claims UNION ALL BY NAME FROM valid_claim_changes)
),
exception_versions AS (
    SELECT *, row_number() OVER (ORDER BY change_no NULLS FIRST, row_no) AS turn
    FROM (FROM valid_exceptions UNION ALL BY NAME FROM valid_exception_changes)
),
loadable_workers AS (
    FROM valid_workers WHERE worker_type NOTNULL AND weekly_capacity_hours NOTNULL
),
loadable_funders AS (
    FROM valid_funders
    WHERE funding_type NOTNULL AND claim_limit NOTNULL AND documentation_sla_days NOTNULL
),
loadable_allocations AS (
    FROM valid_allocations
    WHERE allocation_start_date NOTNULL AND allocation_end_date NOTNULL AND approved_hours >= 0
        AND client_id IN (SELECT client_id FROM valid_clients)
        AND funder_id IN (SELECT funder_id FROM loadable_funders)
),
loadable_visits AS (
    FROM valid_visits
    WHERE service_type NOTNULL AND completed_hours >= 0 AND hourly_rate >= 0
        AND visit_status IN ('Completed', 'Cancelled', 'Missed')
        AND client_id IN (SELECT client_id FROM valid_clients)
        AND worker_id IN (SELECT worker_id FROM loadable_workers)
),
loadable_claims AS (
    FROM valid_claims
    WHERE claim_status IN ('Approved', 'Rejected', 'Pending Review')
        AND visit_id IN (SELECT visit_id FROM loadable_visits)
        AND client_id IN (SELECT client_id FROM valid_clients)
        AND funder_id IN (SELECT funder_id FROM loadable_funders)
),
loadable_exceptions AS (
    FROM valid_exceptions
    WHERE exception_status IN ('Open', 'In Progress', 'Resolved')
        AND priority IN ('High', 'Medium', 'Low')
        AND claim_id IN (SELECT claim_id FROM loadable_claims)
),
source_sizes(source_table, raw_rows, valid_rows, loadable_rows, loaded_rows) AS (
    SELECT 'care_clients', (SELECT count(*) FROM care_clients),
        (SELECT count(*) FROM valid_clients), count(*), count(DISTINCT client_id)
    FROM valid_clients
    UNION ALL
    SELECT 'care_workers', (SELECT count(*) FROM care_workers),
        (SELECT count(*) FROM valid_workers), count(*), count(DISTINCT worker_id)
    FROM loadable_workers
    UNION ALL
    SELECT 'funders', (SELECT count(*) FROM funders),
        (SELECT count(*) FROM valid_funders), count(*), count(DISTINCT funder_id)
    FROM loadable_funders
    UNION ALL
    SELECT 'funding_allocations', (SELECT count(*) FROM funding_allocations),
        (SELECT count(*) FROM valid_allocations), count(*), count(DISTINCT allocation_id)
    FROM loadable_allocations
    UNION ALL
    SELECT 'service_visits', (SELECT count(*) FROM service_visits),
        (SELECT count(*) FROM valid_visits), count(*), count(DISTINCT visit_id)
    FROM loadable_visits
    UNION ALL
    SELECT 'claims', (SELECT count(*) FROM claims),
        (SELECT count(*) FROM valid_claims), count(*), count(DISTINCT claim_id)
    FROM loadable_claims
    UNION ALL
    SELECT 'reconciliation_exceptions', (SELECT count(*) FROM reconciliation_exceptions),
        (SELECT count(*) FROM valid_exceptions), count(*), count(DISTINCT exception_id)
    FROM loadable_exceptions
),
own_ids(source_table, column_name) AS (
    VALUES ('care_clients', 'client_id'), ('care_workers', 'worker_id'), ('funders', 'funder_id'),
        ('funding_allocations', 'allocation_id'), ('service_visits', 'visit_id'),
        ('claims', 'claim_id'), ('reconciliation_exceptions', 'exception_id')
),
raw_records(source_table, record) AS (
    SELECT 'care_clients', to_json(t) FROM care_clients t
    UNION ALL SELECT 'care_workers', to_json(t) FROM care_workers t
    UNION ALL SELECT 'funders', to_json(t) FROM funders t
    UNION ALL SELECT 'funding_allocations', to_json(t) FROM funding_allocations t
    UNION ALL SELECT 'service_visits', to_json(t) FROM service_visits t
    UNION ALL SELECT 'claims', to_json(t) FROM claims t
    UNION ALL SELECT 'reconciliation_exceptions', to_json(t) FROM reconciliation_exceptions t
),
-- Every value of every raw source, as text.
cells AS (
    SELECT source_table, row_no, cell.key AS column_name, cell.value AS value
    FROM (
        SELECT source_table, (record ->> 'row_no')::BIGINT AS row_no,
            unnest(map_entries(record::MAP(VARCHAR, VARCHAR))) AS cell
        FROM raw_records
    )
    WHERE cell.key != 'row_no'
),
-- The delivered lines with their unquoted fields.
split_lines AS (
    SELECT *, [
        nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM export_lines
),
-- Each valid allocation with the spend of its client and funder.
charged_allocations AS (
    SELECT *, (
        SELECT coalesce(sum(claim_amount), 0)::DECIMAL(20, 2) FROM valid_claims c
        WHERE claim_status = 'Approved' AND c.client_id = a.client_id AND c.funder_id = a.funder_id
    ) AS spend
    FROM valid_allocations a
),
-- Each valid claim with what it looks up.
detailed_claims AS (
    SELECT c.*, service_date, service_type, completed_hours, scheduled_hours, hourly_rate,
        documentation_delay_days, city, service_program, funder_name, funding_type
    FROM valid_claims c
    LEFT JOIN current_visits v ON v.visit_id = c.visit_id
    LEFT JOIN current_clients p ON p.client_id = c.client_id
    LEFT JOIN current_funders f ON f.funder_id = c.funder_id
)
