SELECT exception_type, priority, count(*) AS open_count,
    sum(exception_amount)::DECIMAL(20, 2) AS open_exposure
FROM (SELECT DISTINCT ON (exception_id) * FROM exception_versions ORDER BY turn DESC)
WHERE exception_status IS DISTINCT FROM 'Resolved'
GROUP BY ALL
