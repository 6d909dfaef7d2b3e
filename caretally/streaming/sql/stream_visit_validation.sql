SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date,
    count(*) FILTER (accepted) AS accepted_changes,
    count(*) FILTER (NOT accepted) AS rejected_changes,
    count(*) FILTER (
        accepted AND visit_status = 'Completed' AND completed_hours > 1.2 * scheduled_hours
    ) AS over_tolerance
FROM (
    SELECT DISTINCT *, change_no IN (SELECT change_no FROM valid_visit_changes) AS accepted
    FROM visit_updates
)
GROUP BY ALL
