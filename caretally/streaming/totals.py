"""Incremental aggregation over CDC feeds, with result tables derived from the group totals."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.numbers import total
from caretally.operators.cleaning import valid_rows
from caretally.operators.frames import union_all
from caretally.operators.joins import anti_join, filter_by_batch_keys
from caretally.operators.versions import latest
from caretally.schema import Source
from caretally.scratch import written_for_now
from caretally.session import run_in_parallel
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore, Transaction
from caretally.streaming.feeds import Pace, follow, read_feed

# Approximate number of groups per hash bucket of the result table. Buckets are rewritten independently.
GROUPS_PER_BUCKET = 200_000


@dataclass(frozen=True)
class IncrementalAggregate:
    """Maintains the result table ``name`` as source records are inserted and updated.

    A streaming aggregation can only accumulate, but an update must also retract the record's previous
    contribution, possibly from a different group. State is therefore kept in two append-only tables:
    ``<name>_records`` holds the contribution of each record version, and ``<name>_ledger`` holds
    each group's initial total and subsequent deltas. Both are sorted, and a micro-batch reads and
    writes only the affected records and groups.
    """

    name: str
    source: Source
    groups: Mapping[str, Column]
    """Grouping expressions, keyed by output column name."""
    amount: Column
    """A record version's contribution to its group total; null excludes the version."""
    amount_type: str
    listed: Callable[[DataFrame, DataFrame | None], DataFrame]
    """Builds result rows from the totals and limits. Must preserve the grouping columns.

    The totals also include ``records``, ``amount`` and ``opening_amount`` (the export's total).
    """
    limits: DataFrame | None = None
    """Thresholds to compare the totals against. Must include the first grouping column."""

    def run(self, sources: Sources, store: TableStore, pace: Pace) -> DataFrame:
        """Process the feed and return the result table. Only a store's first run reads the export.

        Every run starts with a full refresh of the result table, in case the limits have changed.
        """
        with store.transaction() as transaction:
            tasks = (
                [partial(self._store_limits, transaction)]
                if self.limits is not None
                else []
            )
            if self._ledger not in transaction:
                tasks.append(
                    partial(self._open, transaction, sources.valid(self.source))
                )
            run_in_parallel(store.spark, tasks)
            ledger_df = transaction.read(self._ledger)
            bucket = F.pmod(
                F.hash(*self.groups), F.lit(1 + ledger_df.count() // GROUPS_PER_BUCKET)
            )
            limits_df = None if self.limits is None else transaction.read(self._limits)
            result_df = self.listed(self._sum([ledger_df]), limits_df).withColumn(
                "bucket", bucket
            )
            transaction.create(self.name, dict(result_df.dtypes), "bucket")
            transaction.rewrite(self.name, result_df)
        feed_df = read_feed(store.spark, sources.folder.root, self.source, pace)
        changes_df = self._contributions(valid_rows(feed_df, self.source), "change_no")
        follow(changes_df, store, self.name, partial(self._apply, bucket=bucket), pace)
        return store.read(self.name).drop("bucket")

    @property
    def _records(self) -> str:
        return f"{self.name}_records"

    @property
    def _ledger(self) -> str:
        return f"{self.name}_ledger"

    @property
    def _limits(self) -> str:
        return f"{self.name}_limits"

    def _store_limits(self, transaction: Transaction) -> None:
        transaction.create(
            self._limits, dict(self.limits.dtypes), sort_by=list(self.groups)[:1]
        )
        transaction.rewrite(self._limits, self.limits)

    def _open(self, transaction: Transaction, export_df: DataFrame) -> None:
        records_df = (
            latest(self._contributions(export_df, "row_no"), self.source.key)
            .filter("amount IS NOT NULL")
            .withColumn("change_no", F.lit(None).cast("bigint"))
            .drop("row_no")
        )
        transaction.create(
            self._records, dict(records_df.dtypes), sort_by=[self.source.key]
        )
        entries_df = self._entries(transaction.append(self._records, records_df), 1)
        initial_totals_df = self._sum(
            [entries_df.withColumn("opening_amount", F.col("amount"))]
        )
        transaction.create(
            self._ledger, dict(initial_totals_df.dtypes), sort_by=list(self.groups)
        )
        transaction.append(self._ledger, initial_totals_df)

    def _apply(
        self, transaction: Transaction, batch_df: DataFrame, bucket: Column
    ) -> None:
        key_cols = [self.source.key]
        record_struct = F.struct(*batch_df.columns)
        get_latest = partial(latest, order="change_no", by_key=True)
        existing_df = get_latest(
            filter_by_batch_keys(transaction.read(self._records), batch_df, key_cols),
            *key_cols,
        )
        updates_df = (
            get_latest(batch_df, *key_cols)
            .select(*key_cols, record_struct.alias("new"))
            .join(
                existing_df.select(*key_cols, record_struct.alias("old")),
                key_cols,
                "left",
            )
            .filter("old.change_no IS NULL OR new.change_no > old.change_no")
        )
        with written_for_now(updates_df, transaction.spark) as updates_df:
            append_records = partial(
                transaction.append, self._records, updates_df.select("new.*")
            )
            run_in_parallel(
                transaction.spark,
                [append_records, partial(self._post, transaction, updates_df, bucket)],
            )

    def _post(
        self, transaction: Transaction, updates_df: DataFrame, bucket: Column
    ) -> None:
        """Append the net deltas to the ledger, and recompute result rows for the affected groups."""
        group_cols = list(self.groups)
        new_df = updates_df.select("new.*")
        old_df = updates_df.select("old.*")
        deltas_df = self._sum([self._entries(new_df, 1), self._entries(old_df, -1)])
        appended_df = transaction.append(
            self._ledger, deltas_df.filter("records != 0 OR amount != 0")
        )
        affected_buckets = [
            bucket_id
            for (bucket_id,) in appended_df.select(bucket).distinct().collect()
        ]
        if not affected_buckets:
            return
        entries_df = filter_by_batch_keys(
            transaction.read(self._ledger), appended_df, group_cols, nullable=True
        )
        limits_df = None
        if self.limits is not None:
            limits_df = filter_by_batch_keys(
                transaction.read(self._limits), appended_df, group_cols[:1]
            )
        recomputed_df = self.listed(self._sum([entries_df]), limits_df).withColumn(
            "bucket", bucket
        )
        existing_df = transaction.read(self.name).filter(
            F.col("bucket").isin(affected_buckets)
        )
        unchanged_df = anti_join(existing_df, appended_df, group_cols, nullable=True)
        transaction.rewrite(
            self.name, unchanged_df.unionByName(recomputed_df), affected_buckets
        )

    def _contributions(self, versions_df: DataFrame, order: str) -> DataFrame:
        group_cols = (column.alias(name) for name, column in self.groups.items())
        return versions_df.select(
            self.source.key, *group_cols, self.amount.alias("amount"), order
        )

    def _entries(self, records: DataFrame, sign: int) -> DataFrame:
        """Convert records to ledger entries. A ``sign`` of 1 adds them and -1 retracts them."""
        return records.filter("amount IS NOT NULL").selectExpr(
            *self.groups,
            f"{sign} AS records",
            f"amount * {sign} AS amount",
            "0 AS opening_amount",
        )

    def _sum(self, entry_dfs: list[DataFrame]) -> DataFrame:
        return (
            union_all(entry_dfs)
            .groupBy(*self.groups)
            .agg(
                total("records", "bigint").alias("records"),
                total("amount", self.amount_type).alias("amount"),
                total("opening_amount", self.amount_type).alias("opening_amount"),
            )
        )
