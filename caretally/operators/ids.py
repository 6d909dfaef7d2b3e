"""Uniqueness and referential integrity checks on id columns.

Foreign keys are checked without a join. A single aggregation counts each id's rows in every table
that has the column, so a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.numbers import total
from caretally.operators.frames import create_literal_df, union_all
from caretally.operators.measures import Measure
from caretally.operators.versions import split_duplicate_candidates
from caretally.schema import Source

Tables = Mapping[Source, DataFrame]

# Keys for detecting possible duplicates, in priority order. A table uses the first one it has.
DUPLICATE_KEYS = (
    "visit_id",
    "claim_id",
    "client_id",
    "worker_id",
    "exception_id",
    "allocation_id",
    "funder_id",
)

MAX_EXAMPLE_IDS = 5


def choose_dedup_key(source: Source, available_columns: Collection[str]) -> str | None:
    """Return the id column for duplicate detection, or None if only whole rows can be compared."""
    candidates = (
        name
        for name in DUPLICATE_KEYS
        if name in source.columns and name in available_columns
    )
    return next(candidates, None)


def find_duplicate_ids(tables: Tables) -> DataFrame:
    """Return the ids with multiple rows and the number of distinct ``versions`` of each."""
    return union_all(
        _find_source_duplicates(df, source) for source, df in tables.items()
    )


def summarize_orphan_keys(tables: Tables) -> DataFrame:
    """Count the ids missing from each foreign key's parent table, with up to five examples."""
    parents = {source.key: source for source in tables}
    foreign_keys = [
        (s.name, name) for s in tables for name in s.foreign_keys if name in parents
    ]
    referenced_parents = dict.fromkeys(parents[name] for _, name in foreign_keys)
    orphans = union_all(
        _find_orphan_keys(tables, parent) for parent in referenced_parents
    )

    group_keys = ["source_table", "column_name"]
    expected_checks = create_literal_df(
        orphans.sparkSession,
        (dict(zip(group_keys, foreign_key)) for foreign_key in foreign_keys),
        "source_table string, column_name string",
    )
    counts = orphans.groupBy(*group_keys).agg(
        F.count("*").alias("ids"), F.sum("n").alias("n")
    )
    # Spark applies the rank limit before the shuffle, so each task emits at most five ids per group.
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy("id"))
    examples = (
        orphans.withColumn("rank", rank)
        .filter(f"rank <= {MAX_EXAMPLE_IDS}")
        .select(*group_keys, "id")
    )
    has_orphans = F.count("id") > 0
    return (
        union_all([expected_checks, counts, examples])
        .groupBy(*group_keys)
        .agg(
            F.when(has_orphans, "FAIL").otherwise("PASS").alias("status"),
            total("ids", "bigint").alias("orphan_ids"),
            total("n", "bigint").alias("orphan_rows"),
            F.when(
                has_orphans, F.array_join(F.sort_array(F.collect_list("id")), ",")
            ).alias("examples"),
        )
    )


def build_id_measures(tables: Tables, parent: Source) -> list[Measure]:
    """Build each table's checks on the parent's id, to evaluate over :func:`count_rows_by_id`."""
    key = parent.key
    sources = _sources_with_column(tables, key)
    measures = []
    for source in sources:
        table = source.name
        duplicate_count_sql = f"coalesce(sum(greatest({table} - 1, 0)), 0)"
        if source is parent:
            measures.append(Measure(table, "unique_id", key, duplicate_count_sql))
        elif parent in sources:
            is_orphan_sql = f"id IS NOT NULL AND {table} > 0 AND {parent.name} = 0"
            example_sql = f"'such as ' || min(id) FILTER (WHERE {is_orphan_sql})"
            measures.append(
                Measure(
                    table, "foreign_key", key, f"count_if({is_orphan_sql})", example_sql
                )
            )
        if choose_dedup_key(source, tables[source].columns) == key:
            measures.append(Measure(table, "duplicates", key, duplicate_count_sql))
    return measures


def count_rows_by_id(tables: Tables, key: str) -> DataFrame:
    """Return one row per ``id`` in the ``key`` column, with a row count column for each table."""
    indexed_sources = list(enumerate(_sources_with_column(tables, key)))
    tagged_ids = union_all(
        tables[s].selectExpr(f"{key} AS id", f"{i} AS holder")
        for i, s in indexed_sources
    )
    return tagged_ids.groupBy("id").agg(
        *(
            F.expr(f"count_if(holder = {i}) AS {source.name}")
            for i, source in indexed_sources
        )
    )


def _sources_with_column(tables: Tables, key: str) -> list[Source]:
    return [s for s, df in tables.items() if key in s.columns and key in df.columns]


def _find_orphan_keys(tables: Tables, parent: Source) -> DataFrame:
    child_tables = [
        s.name for s in _sources_with_column(tables, parent.key) if s is not parent
    ]
    return (
        count_rows_by_id(tables, parent.key)
        .filter(f"id IS NOT NULL AND {parent.name} = 0")
        .unpivot("id", child_tables, "source_table", "n")
        .filter("n > 0")
        .withColumn("column_name", F.lit(parent.key))
    )


def _find_source_duplicates(df: DataFrame, source: Source) -> DataFrame:
    """Find a source's duplicate ids, shuffling and comparing full rows only for candidate ids."""
    candidates, _ = split_duplicate_candidates(df, source.key)
    return (
        candidates.groupBy(*source.columns)
        .agg(
            F.count("*").alias("n"),
            F.min("row_no").alias("low"),
            F.max("row_no").alias("high"),
        )
        .groupBy(F.col(source.key).alias("record_id"))
        .agg(
            (F.sum("n") - 1).alias("extra_rows"),
            F.count("*").alias("versions"),
            F.min("low").alias("first_row_no"),
            F.max("high").alias("last_row_no"),
        )
        .select(F.lit(source.name).alias("source_table"), "*")
        .filter("extra_rows > 0")
    )
