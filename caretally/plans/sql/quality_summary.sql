SELECT count(*) AS checks, count(*) FILTER (status = 'PASS') AS passes,
    count(*) FILTER (status = 'WARN') AS warnings, count(*) FILTER (status = 'FAIL') AS failures
FROM quality_report
