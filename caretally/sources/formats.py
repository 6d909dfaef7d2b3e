"""Read and write options for each supported file format."""

# Quotes are doubled and whitespace is preserved, so strings round-trip, except that empty strings
# become null.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "multiLine": "true", "mode": "FAILFAST", "lineSep": "\n"},
}

# Cap the rows per file because multiline CSV is not splittable: one task must read each whole file.
WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "quoteAll": "true",
        "lineSep": "\n",
        "maxRecordsPerFile": "1000000",
    },
}

# In sorted files, small pages let a filter on a few ids skip nearly all rows. These tables are
# rewritten often, and Zstandard compresses sorted ids much better than Snappy does.
SORTED_PARQUET = {
    "parquet.page.row.count.limit": "2000",
    "parquet.dictionary.page.size": "65536",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
