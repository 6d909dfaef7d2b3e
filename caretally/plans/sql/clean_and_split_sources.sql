SELECT source_table AS output_name, valid_rows, NULL::BIGINT AS rejected_rows FROM source_sizes
UNION ALL
SELECT source_table || '_rejected', NULL, raw_rows - valid_rows
FROM source_sizes
WHERE raw_rows > valid_rows
