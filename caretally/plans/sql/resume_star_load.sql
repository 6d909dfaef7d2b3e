SELECT phase, source_table, CASE
    WHEN phase != 'stopped' OR source_table IN ('care_clients', 'care_workers', 'funders')
    THEN loaded_rows ELSE 0
END AS visible_rows
FROM (SELECT *, unnest(['stopped', 'restarted', 'repeated']) AS phase FROM source_sizes)
