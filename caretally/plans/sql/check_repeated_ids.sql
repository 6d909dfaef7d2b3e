SELECT source_table, record ->> column_name AS record_id, count(*) - 1 AS extra_rows,
    count(DISTINCT json_merge_patch(record, '{"row_no": null}')) AS versions,
    min((record ->> 'row_no')::BIGINT) AS first_row_no,
    max((record ->> 'row_no')::BIGINT) AS last_row_no
FROM raw_records JOIN own_ids USING (source_table)
GROUP BY ALL
HAVING count(*) > 1
