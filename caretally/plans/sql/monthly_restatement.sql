WITH versions(measure, id, row_no, change_no, day, amount) AS (
    SELECT 'completed_hours', visit_id, row_no, change_no, service_date,
        if(visit_status = 'Completed', completed_hours, 0)
    FROM (FROM loadable_visits UNION ALL BY NAME FROM valid_visit_changes)
    UNION ALL
    SELECT 'approved_dollars', claim_id, row_no, change_no, claim_date,
        if(claim_status = 'Approved', claim_amount, 0)
    FROM (FROM loadable_claims UNION ALL BY NAME FROM valid_claim_changes)
    UNION ALL
    SELECT 'open_exposure', exception_id, row_no, change_no, detected_date,
        if(exception_status = 'Resolved', 0, exception_amount)
    FROM (FROM loadable_exceptions UNION ALL BY NAME FROM valid_exception_changes)
),
valued AS (SELECT *, strftime(day, '%Y-%m') AS month_label, coalesce(amount, 0) AS v FROM versions),
earlier AS (
    SELECT DISTINCT ON (measure, id) * FROM valued WHERE change_no ISNULL ORDER BY row_no DESC
),
later AS (
    SELECT DISTINCT ON (measure, id) *, count(row_no) OVER (PARTITION BY measure, id) > 0 AS existed
    FROM valued ORDER BY change_no DESC NULLS LAST, row_no DESC
)
SELECT measure, month_label, coalesce(COLUMNS(* EXCLUDE (measure, month_label)), 0)::DECIMAL(20, 2)
FROM (
    SELECT measure, month_label, sum(e.v) AS before_total,
        sum(l.v) FILTER (NOT existed) AS added,
        sum(l.v) FILTER (existed AND e.v ISNULL) AS moved_in,
        sum(e.v) FILTER (l.v ISNULL) AS moved_out,
        sum(l.v - e.v) AS revised, sum(l.v) AS after_total
    FROM earlier e FULL JOIN later l USING (measure, id, month_label)
    GROUP BY measure, month_label
)
