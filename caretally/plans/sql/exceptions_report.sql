SELECT exception_type, count(*) AS exception_count,
    coalesce(sum(exception_amount), 0)::DECIMAL(20, 2) AS exposure,
    count(*) FILTER (is_open) AS open_count,
    coalesce(sum(exception_amount) FILTER (is_open), 0)::DECIMAL(20, 2) AS open_exposure,
    count(*) FILTER (is_open AND priority = 'High') AS open_high_count
FROM (SELECT *, exception_status IS DISTINCT FROM 'Resolved' AS is_open FROM valid_exceptions)
GROUP BY ROLLUP (exception_type)
