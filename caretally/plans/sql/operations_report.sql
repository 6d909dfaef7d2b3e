SELECT (row_number() OVER (ORDER BY capacity_utilization_pct DESC, worker_id, week_start))::INT
    AS position, *, count(*) OVER () AS over_capacity_weeks
FROM worker_capacity_utilization
QUALIFY position <= 100
