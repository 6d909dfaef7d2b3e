"""Load the star schema into a :class:`~caretally.sources.store.TableStore`.

Facts are partitioned by month and stored in runs sorted by id. A load rewrites only the affected
partitions, so reads are plain scans with partition pruning by month and data skipping by id.
Unchanged rows in those partitions are copied to the new files without a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.rules import (
    ValidationRule,
    violates_any_rule,
    violated_rule_labels,
)
from caretally.operators import star
from caretally.operators.cleaning import (
    split_valid_and_rejected,
    valid_rows,
    validity_rules,
)
from caretally.operators.constraints import (
    load_rules,
    mark_foreign_keys,
    find_missing_parent_keys,
)
from caretally.operators.frames import union_all
from caretally.operators.joins import (
    is_large,
    lookup_join,
    filter_by_batch_keys,
    split_by_bloom_filter,
)
from caretally.schema import (
    DIM_DATE,
    DIM_DATE_COLUMNS,
    DIM_SERVICE,
    DIM_SERVICE_COLUMNS,
    DIMENSIONS,
    FACT_ALLOCATION,
    FACT_VISIT,
    FACTS,
    CDC_FACTS,
    MONTH_KEY,
    PARENT_TABLE,
    REPORT_YEAR,
    STAR_TABLES,
    VISITS,
    Source,
    StarTable,
)
from caretally.scratch import Workspace, written_for_now
from caretally.session import run_in_parallel, writing_unsorted
from caretally.sources.store import Snapshot, TableStore, Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadContext:
    """Metadata for a load of full records."""

    exported_on: date | None = None
    """Inclusive cutoff date of the export. Undated rows never overwrite a CDC change."""
    quarantine: str = "quarantine"
    """Suffix for quarantine table names."""

    def quarantine_name(self, table: StarTable) -> str:
        """Return the name of the table holding the latest such load's rejected rows and reasons."""
        return f"{table.source.name}_{self.quarantine}"


def has_export(snapshot: Snapshot, table: StarTable) -> bool:
    """Return whether an export, even an empty one, has been loaded into the table."""
    return LoadContext().quarantine_name(table) in snapshot


def create_tables(transaction: Transaction) -> None:
    """Create the five dimension tables and four fact tables if they do not exist."""
    for table in STAR_TABLES:
        _create(transaction, table)
    transaction.create(DIM_SERVICE, DIM_SERVICE_COLUMNS)
    transaction.create(DIM_DATE, DIM_DATE_COLUMNS)


def load_star(
    store: TableStore,
    exports: Mapping[Source, DataFrame],
    year: int = REPORT_YEAR,
    load: LoadContext = LoadContext(),
    after_fact: Callable[[StarTable], None] | None = None,
) -> None:
    """Upsert the exports: all dimensions in one commit, and then all facts in another.

    Rows that fail validation or foreign key checks are quarantined.
    ``after_fact`` is called for each fact table after it is written and before it is committed.
    """
    valid_dfs = {source: valid_rows(df, source) for source, df in exports.items()}
    years = star.get_calendar_years(
        store.spark, [year], {fact: valid_dfs[fact.source] for fact in FACTS}
    )
    with store.transaction() as dim_transaction:
        create_tables(dim_transaction)
        dim_tasks = [
            partial(
                load_export,
                dim_transaction,
                t,
                exports[t.source],
                load_rules(t.source),
                load,
            )
            for t in DIMENSIONS
        ]
        dim_tasks.append(
            partial(add_services, dim_transaction, valid_dfs[VISITS], "export")
        )
        dim_tasks.append(partial(add_calendar, dim_transaction, years))
        run_in_parallel(store.spark, dim_tasks)

    with store.transaction() as fact_transaction:

        def load_sequentially(*tables: StarTable) -> None:
            for table in tables:
                _load_fact(fact_transaction, table, exports[table.source], load)
                log.info("Wrote %s", table.name)
                if after_fact:
                    after_fact(table)

        fact_tasks = [
            partial(load_sequentially, *CDC_FACTS),
            partial(load_sequentially, FACT_ALLOCATION),
        ]
        run_in_parallel(store.spark, fact_tasks)


def check_references(
    snapshot: Snapshot, table: StarTable, rows: DataFrame
) -> tuple[DataFrame, list[ValidationRule]]:
    """Return the rows with a match flag per foreign key, and the rules that check those flags."""
    parent_dfs = {}
    for key in table.source.foreign_keys:
        parent_dfs[key] = snapshot.read(PARENT_TABLE[key].name).select(key)
        if PARENT_TABLE[key] in FACTS:
            # For a small load, prefilter the parent fact table by the batch keys. Force a sort-merge
            # join so the result is never broadcast, however well its files compress.
            parent_dfs[key] = filter_by_batch_keys(parent_dfs[key], rows, [key]).hint(
                "merge"
            )
    return mark_foreign_keys(rows, parent_dfs)


def load_export(
    transaction: Transaction,
    table: StarTable,
    rows: DataFrame,
    rules: list[ValidationRule],
    load: LoadContext = LoadContext(),
) -> None:
    """Upsert the export rows that pass validation, and quarantine the rest."""
    _store_export(transaction, table, *split_valid_and_rejected(rows, rules), load)


def apply_changes(
    transaction: Transaction, feeds: Mapping[StarTable, DataFrame]
) -> None:
    """Merge each feed's valid changes into its fact table, and quarantine the invalid ones.

    Foreign keys and statuses are not checked, because a claim may arrive before its visit.
    """
    tasks, valid_dfs = [], {}
    for table, changes in feeds.items():
        valid_dfs[table], rejected_df = split_valid_and_rejected(
            changes, validity_rules(table.source)
        )
        quarantine = partial(
            transaction.insert_absent, f"{table.source.feed}_quarantine"
        )
        tasks.append(partial(merge_versions, transaction, table, valid_dfs[table]))
        tasks.append(partial(quarantine, rejected_df.distinct(), ["change_no"]))
    run_in_parallel(
        transaction.spark, [*tasks, partial(extend_dimensions, transaction, valid_dfs)]
    )


def extend_dimensions(
    transaction: Transaction, changes: Mapping[StarTable, DataFrame]
) -> None:
    """Add new dates and service types from the changes to their dimension tables, if those exist."""
    if DIM_DATE in transaction:
        add_calendar(
            transaction, star.get_calendar_years(transaction.spark, [], changes)
        )
    if DIM_SERVICE in transaction and FACT_VISIT in changes:
        add_services(transaction, changes[FACT_VISIT], "updates")


def merge_versions(
    transaction: Transaction,
    table: StarTable,
    versions: DataFrame,
    exported_on: date | None = None,
    are_first: bool = False,
) -> None:
    """Upsert export or CDC rows, rewriting only the affected month partitions.

    Set ``are_first`` for export rows that precede every stored version of their ids.
    """
    _create(transaction, table)
    df = star.build_warehouse_rows(versions, table, exported_on)
    if not transaction.paths(table.name):
        transaction.rewrite(table.name, df, shuffle=False)
        return

    target_df = transaction.read(table.name)
    key_cols = [table.source.key]
    upserts_df = star.compute_upserts(
        filter_by_batch_keys(target_df, versions, key_cols), df, table, are_first
    )
    with written_for_now(upserts_df, transaction.spark) as upserts_df:
        if upserts_df.isEmpty():
            return
        affected_months = None
        if table in FACTS:
            months_df = upserts_df.selectExpr(
                f"explode(array({MONTH_KEY}, former_month))"
            ).dropna()
            affected_months = [month for (month,) in months_df.distinct().collect()]
            target_df = target_df.filter(F.col(MONTH_KEY).isin(affected_months))
        candidates_df, unmatched_df = target_df, None
        if is_large(target_df):
            candidates_df, unmatched_df = split_by_bloom_filter(
                target_df, upserts_df.select(key_cols), key_cols
            )
        candidates_df = lookup_join(
            candidates_df,
            upserts_df.withColumn("changed", F.lit(True)),
            key_cols,
            ["changed"],
        )
        unchanged_df = candidates_df.filter("changed IS NULL").drop("changed")
        df = unchanged_df.unionByName(upserts_df.select(*table.columns))
        transaction.rewrite(table.name, df, affected_months, carried=unmatched_df)


def add_services(transaction: Transaction, visits: DataFrame, load: str) -> None:
    """Insert new service types from the visits into the service dimension."""
    transaction.insert_absent(
        DIM_SERVICE, star.build_service_dimension(visits, load), ["service_code"]
    )


def add_calendar(transaction: Transaction, years: DataFrame) -> None:
    """Insert any missing dates for the given years into the date dimension."""
    transaction.insert_absent(DIM_DATE, star.build_date_dimension(years), ["date_key"])


def _load_fact(
    transaction: Transaction, table: StarTable, rows: DataFrame, load: LoadContext
) -> None:
    """Load a fact export, staging valid and rejected rows separately to check foreign keys once."""
    with Workspace(transaction.spark) as workspace:
        flagged_df, foreign_key_rules = _check_export_references(
            transaction, workspace, table, rows
        )
        rules = load_rules(table.source) + foreign_key_rules
        flagged_df = flagged_df.withColumn(
            "refused", violates_any_rule(rules).cast("int")
        )
        with writing_unsorted(transaction.spark):
            flagged_df = workspace.write(flagged_df, partition="refused")
        rejected_df = flagged_df.filter("refused = 1").withColumn(
            "reasons", violated_rule_labels(rules)
        )
        _store_export(
            transaction, table, flagged_df.filter("refused = 0"), rejected_df, load
        )


def _check_export_references(
    snapshot: Snapshot, workspace: Workspace, table: StarTable, rows: DataFrame
) -> tuple[DataFrame, list[ValidationRule]]:
    """Run :func:`check_references`, with a key-only lookup first for large exports.

    Only the rows that may reference a missing parent then need to be shuffled.
    """
    if not is_large(rows):
        return check_references(snapshot, table, rows)
    parent_dfs = {
        key: snapshot.read(PARENT_TABLE[key].name) for key in table.source.foreign_keys
    }
    missing_keys_df = union_all(
        find_missing_parent_keys(rows, parent_df, key)
        for key, parent_df in parent_dfs.items()
    )
    candidates_df, matched_df = split_by_bloom_filter(
        rows, workspace.write(missing_keys_df), *([key] for key in parent_dfs)
    )
    flagged_df, rules = check_references(
        snapshot, table, workspace.write(candidates_df)
    )
    match_flags = {
        flag_col: F.lit(True) for flag_col in flagged_df.drop(*rows.columns).columns
    }
    return flagged_df.unionByName(matched_df.withColumns(match_flags)), rules


def _store_export(
    transaction: Transaction,
    table: StarTable,
    valid_df: DataFrame,
    rejected_df: DataFrame,
    load: LoadContext,
) -> None:
    rejected_df = rejected_df.select("row_no", *table.source.columns, "reasons")
    run_in_parallel(
        transaction.spark,
        [
            partial(_merge_export, transaction, table, valid_df, load.exported_on),
            partial(transaction.replace, load.quarantine_name(table), rejected_df),
        ],
    )


def _merge_export(
    transaction: Transaction,
    table: StarTable,
    rows: DataFrame,
    exported_on: date | None,
) -> None:
    """Upsert an export, prefiltering to changed ids if it is over half the size of a large table."""
    with Workspace(transaction.spark) as workspace:
        if transaction.paths(table.name) and is_large(
            target_df := transaction.read(table.name)
        ):
            if rows.count() > target_df.count() / 2:
                changed_ids_df = workspace.write(
                    star.find_changed_ids(target_df, rows, table, exported_on)
                )
                rows = workspace.write(
                    filter_by_batch_keys(rows, changed_ids_df, [table.source.key])
                )
        merge_versions(transaction, table, rows, exported_on)


def _create(transaction: Transaction, table: StarTable) -> None:
    if table in FACTS:
        transaction.create(table.name, table.columns, MONTH_KEY, [table.source.key])
    else:
        transaction.create(table.name, table.columns)
