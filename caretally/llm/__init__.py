"""Text corpus preparation for language-model training: filter, deduplicate, mix, pack and shard.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- operators preserve all input rows and columns and append their output columns, replacing any
  input column of the same name;
- null text is treated as empty, and text is never truncated;
- ids may be null or duplicated, and every row is treated as a separate document;
- empty input produces an empty result with the usual schema.

Intermediate results are materialized as Parquet under ``spark.checkpoint.dir``, so losing an
executor only reruns its in-flight tasks. Nothing else in the library imports this package.
"""
