"""Transform source rows to the star schema and compute upserts against the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.dates import date_key, days_of_year
from caretally.operators.constraints import FLAG_DEFAULTS
from caretally.operators.frames import create_literal_df, union_all
from caretally.operators.joins import is_large, anti_join
from caretally.operators.versions import split_duplicate_candidates
from caretally.schema import MONTH_KEY, StarTable


def build_warehouse_rows(
    versions_df: DataFrame, table: StarTable, exported_on: date | None = None
) -> DataFrame:
    """Deduplicate an export or change feed to one warehouse row per id.

    All columns, including null values and ``date_key``, come from the latest version. Tables with
    ``keeps_first_date`` take only the event date from the earliest version. In a large export, rows
    known to have a unique id skip the shuffle.
    """
    if "change_no" in versions_df.columns or not is_large(versions_df):
        return _to_warehouse_schema(versions_df, table, exported_on, by_id=True)
    candidates_df, unique_df = split_duplicate_candidates(versions_df, table.source.key)
    deduplicated_df = _to_warehouse_schema(
        candidates_df, table, exported_on, by_id=True
    )
    return _to_warehouse_schema(unique_df, table, exported_on, by_id=False).unionByName(
        deduplicated_df
    )


def find_changed_ids(
    stored_df: DataFrame,
    export_df: DataFrame,
    table: StarTable,
    exported_on: date | None = None,
) -> DataFrame:
    """Return the id of each new or changed export row. Loading any other id is a no-op.

    Only ids and 64-bit hashes are shuffled; a collision hides a change with probability 1 in 2^64.
    """
    key = table.source.key
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    digest = F.xxhash64(*table.columns, *map(F.isnull, table.columns)).alias("digest")
    digests_df = _to_warehouse_schema(
        export_df, table, exported_on, by_id=False
    ).select(key, digest)
    return anti_join(
        digests_df, stored_df.select(key, digest).hint("merge"), ["digest", key]
    ).select(key)


def _to_warehouse_schema(
    versions_df: DataFrame, table: StarTable, exported_on: date | None, by_id: bool
) -> DataFrame:
    """Return one warehouse row per id if ``by_id`` is set, otherwise one per version."""
    source = table.source
    is_feed = "change_no" in versions_df.columns
    order_col = "change_no" if is_feed else "row_no"
    exported_at = exported_on and datetime.combine(exported_on, time.max, timezone.utc)
    version_at = (
        F.col("changed_at") if is_feed else F.lit(exported_at).cast("timestamp")
    )

    def select_version(
        agg_func: Callable[[Column, str], Column], value: Column
    ) -> Column:
        return (
            agg_func(value, order_col)
            if by_id
            else F.when(F.isnotnull(order_col), value)
        )

    version_exprs = [
        select_version(
            F.max_by, F.struct(*source.columns, version_at.alias("at"))
        ).alias("last")
    ]
    columns = {
        name: F.expr(
            f"coalesce(last.{name}, {FLAG_DEFAULTS[name]})"
            if name in FLAG_DEFAULTS
            else f"last.{name}"
        )
        for name in source.columns
        if name != source.key
    }
    if table.event_date:
        columns["date_key"] = date_key(f"last.{table.event_date}")
        columns[MONTH_KEY] = (columns["date_key"] / 100).cast("int")
    if table.keeps_first_date:
        change_no = F.col("change_no") if is_feed else F.lit(None).cast("bigint")
        del columns[table.event_date]
        columns["version_at"] = F.col("last.at")
        version_exprs += [
            select_version(F.min_by, F.col(table.event_date)).alias(table.event_date),
            (F.min(change_no) if by_id else change_no).alias("first_change_no"),
            (F.max(change_no) if by_id else change_no).alias("last_change_no"),
        ]
    if by_id:
        df = versions_df.groupBy(source.key).agg(*version_exprs)
    else:
        df = versions_df.select(source.key, *version_exprs)
    return df.withColumns(columns).select(*table.columns)


def compute_upserts(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    table: StarTable,
    overwrite_first_date: bool = False,
) -> DataFrame:
    """Merge incoming warehouse rows with stored rows and return those that are new or changed.

    Between two changes, the higher change number takes precedence. Otherwise the incoming row is
    applied unless it is older. An undated export counts as older than any dated version, so
    reloading an export never reverts a change. The first date is replaced only by a late-arriving
    earlier change, or when ``overwrite_first_date`` is set. Applying changes is therefore
    idempotent and order-independent. Fact rows also get a ``former_month`` column.
    """
    key = table.source.key
    old, new = F.col("old"), F.col("new")
    merged = new
    if table.keeps_first_date:
        is_stale = F.coalesce(
            new["last_change_no"] <= old["last_change_no"],
            new["version_at"] < old["version_at"],
            old["version_at"].isNotNull(),
        )
        is_earlier = (
            old.isNull()
            | (new["first_change_no"] < old["first_change_no"])
            | overwrite_first_date
        )
        latest = F.when(is_stale, old).otherwise(new)
        earliest = F.when(is_earlier, new).otherwise(old)
        merged = latest
        for name in (table.event_date, "first_change_no"):
            merged = merged.withField(name, earliest[name])

    row_struct = F.struct(*table.columns)
    return (
        incoming_df.select(key, row_struct.alias("new"))
        .join(stored_df.select(key, row_struct.alias("old")), key, "left")
        .withColumn("merged", merged)
        .filter("merged IS DISTINCT FROM old")
        .select(
            "merged.*",
            *([old[MONTH_KEY].alias("former_month")] if table.event_date else []),
        )
    )


def with_origin(fact_df: DataFrame, table: StarTable) -> DataFrame:
    """Select source columns, ``date_key`` and ``origin`` (``export``, ``updates`` or ``both``)."""
    first_from_export = F.isnull("first_change_no")
    last_from_export = F.isnull("last_change_no")
    origin = (
        F.when(first_from_export != last_from_export, "both")
        .when(first_from_export, "export")
        .otherwise("updates")
    )
    return fact_df.select(*table.source.columns, "date_key", origin.alias("origin"))


def build_service_dimension(visits: DataFrame, load_id: str) -> DataFrame:
    """Build a dimension row for each distinct service type, tagged with ``load_id``."""
    return (
        visits.select("service_type")
        .dropna()
        .distinct()
        .select(
            F.col("service_type").alias("service_code"),
            F.col("service_type").alias("service_name"),
            F.lit(load_id).alias("first_load"),
        )
    )


def get_calendar_years(
    spark: SparkSession,
    required_years: Iterable[int],
    facts: Mapping[StarTable, DataFrame],
) -> DataFrame:
    """Return the distinct years from ``required_years`` and the fact tables' event dates."""
    required_years_df = create_literal_df(
        spark, ({"year": year} for year in required_years), "year int"
    )
    fact_year_dfs = (
        df.select(F.year(fact.event_date).alias("year")) for fact, df in facts.items()
    )
    return union_all([required_years_df, *fact_year_dfs]).dropna().distinct()


def build_date_dimension(years_df: DataFrame) -> DataFrame:
    """Build date dimension rows for every day of the given years. Monday is day 0 of the week."""
    date_col = "date_string"
    return years_df.select(F.explode(days_of_year("year")).alias(date_col)).select(
        date_key(date_col).alias("date_key"),
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        F.dayofmonth(date_col).alias("day"),
        F.weekday(date_col).alias("day_of_week"),
        date_col,
        F.quarter(date_col).alias("quarter"),
    )
