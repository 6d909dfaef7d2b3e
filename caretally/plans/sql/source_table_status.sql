SELECT source_table, 'loaded' AS status, raw_rows AS data_rows, true AS all_loaded,
    source_table || '.parquet' AS source
FROM source_sizes
