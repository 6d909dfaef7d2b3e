SELECT source_table, if(count(file_name) > 0, 'loaded', 'missing') AS status,
    count(DISTINCT file_name) AS files,
    count(*) FILTER (line_no != 1 AND line_text != '') AS data_rows,
    bool_and(count(file_name) > 0) OVER () AS all_loaded
FROM own_ids LEFT JOIN export_lines USING (source_table)
GROUP BY source_table
