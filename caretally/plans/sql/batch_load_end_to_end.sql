SELECT source_table, raw_rows, valid_rows, raw_rows - valid_rows AS rejected_rows, loaded_rows,
    count(*) FILTER (status = 'WARN') AS warnings, count(*) FILTER (status = 'FAIL') AS failures
FROM source_sizes JOIN quality_report USING (source_table)
GROUP BY ALL
