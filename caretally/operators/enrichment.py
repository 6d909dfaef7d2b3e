"""Enrich claims and exceptions with columns from related tables, and filter on those columns.

Enrichment preserves all rows of the first argument. Lookup tables must have one row per id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.dates import month_start
from caretally.functions.numbers import zero_if_null, ratio
from caretally.functions.terms import hours_variance
from caretally.operators.frames import union_all
from caretally.operators.joins import lookup_join
from caretally.operators.ranking import with_global_rank
from caretally.schema import VISITS

# Number of values the overview preselects for each filter. The filters cascade in this order.
DEFAULT_SELECTION_SIZES = {"city": 5, "service_program": 3, "funder_name": 3}


@dataclass(frozen=True)
class ClaimFilter:
    """Filter criteria for claims. Empty selections and unset dates are ignored."""

    city: Sequence[str] = ()
    service_program: Sequence[str] = ()
    funder_name: Sequence[str] = ()
    first_day: date | None = None
    last_day: date | None = None

    def apply(self, claims: DataFrame) -> DataFrame:
        """Return the claims that match every active filter. The input must already be enriched."""
        for name in DEFAULT_SELECTION_SIZES:
            if selected := getattr(self, name):
                claims = claims.filter(F.col(name).isin(list(selected)))
        if self.first_day:
            claims = claims.filter(F.col("service_date") >= self.first_day)
        if self.last_day:
            claims = claims.filter(F.col("service_date") <= self.last_day)
        return claims


def with_client_and_funder(
    claims: DataFrame, clients: DataFrame, funders: DataFrame
) -> DataFrame:
    """Add the city and program of the client on the claim, and the funder's name and type."""
    with_client = lookup_join(claims, clients, "client_id", ["city", "service_program"])
    return lookup_join(
        with_client, funders, "funder_id", ["funder_name", "funding_type"]
    )


def with_visit_columns(
    claims: DataFrame, visits: DataFrame, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add ``columns`` from each claim's visit.

    There are as many visits as claims, so a sort-merge hint prevents broadcasting them. Spark would
    otherwise rely on their file size, which is many times smaller than their size in memory.
    """
    return lookup_join(claims, visits.hint("merge"), "visit_id", columns, how=how)


def claims_with_details(
    claims: DataFrame, visits: DataFrame, clients: DataFrame, funders: DataFrame
) -> DataFrame:
    """Add visit, client and funder details, and the visit's variance from its scheduled hours."""
    visit_columns = [
        "service_type",
        "completed_hours",
        "scheduled_hours",
        "hourly_rate",
    ]
    claims = with_visit_columns(claims, visits, visit_columns)
    return with_client_and_funder(claims, clients, funders).withColumns(
        {
            "hours_variance": hours_variance(),
            "hours_variance_ratio": zero_if_null(
                ratio(hours_variance(), "scheduled_hours")
            ),
        }
    )


def claims_with_visits(claims: DataFrame, visits: DataFrame) -> DataFrame:
    """Add all visit columns and flag client id mismatches between claim and visit."""
    visit_columns = [
        name for name in VISITS.columns if name not in ("visit_id", "client_id")
    ]
    return with_visit_columns(
        claims.withColumnRenamed("client_id", "client_id_claim"),
        visits.withColumnRenamed("client_id", "client_id_visit"),
        ["client_id_visit", *visit_columns],
    ).withColumn(
        "client_differs", F.expr("(client_id_claim != client_id_visit) IS TRUE")
    )


def exceptions_with_claims(exceptions: DataFrame, claims: DataFrame) -> DataFrame:
    """Add the amount, status, client and funder of the disputed claim."""
    claim_columns = ["claim_amount", "claim_status", "client_id", "funder_id"]
    # Few claims are disputed, so prefiltering with a one-to-one semi join reduces the lookup shuffle.
    disputed_claims = claims.join(
        count_exceptions_by_claim(exceptions), "claim_id", "left_semi"
    )
    return lookup_join(exceptions, disputed_claims, "claim_id", claim_columns)


def count_exceptions_by_claim(exceptions: DataFrame) -> DataFrame:
    """Count exceptions per claim id."""
    return exceptions.groupBy("claim_id").agg(F.count("*").alias("exception_rows"))


def get_filter_options(
    claims: DataFrame, visits: DataFrame, clients: DataFrame, funders: DataFrame
) -> DataFrame:
    """Return each claim filter's options, numbered in sort order, and the service date range.

    Only the distinct foreign keys of the claims are joined, never the claim rows themselves.
    """

    def filter_referenced(table: DataFrame, key: str) -> DataFrame:
        return table.join(claims.select(key).distinct(), key, "left_semi")

    def unpivot_options(table: DataFrame, *columns: str) -> DataFrame:
        return table.unpivot([], list(columns), "filter_name", "option_value")

    options = union_all(
        [
            unpivot_options(
                filter_referenced(clients, "client_id"), "city", "service_program"
            ),
            unpivot_options(filter_referenced(funders, "funder_id"), "funder_name"),
        ]
    )
    ranked = with_global_rank(
        options.dropna().distinct(), ["filter_name", "option_value"]
    )
    offsets = ranked.groupBy("filter_name").agg(F.min("position").alias("start"))
    categorical_options = lookup_join(
        ranked, offsets, "filter_name", ["start"]
    ).selectExpr("filter_name", "int(position - start + 1) AS position", "option_value")
    date_range = (
        filter_referenced(visits, "visit_id")
        .agg(F.array(F.min("service_date"), F.max("service_date")).alias("ends"))
        .select(F.posexplode("ends").alias("index", "day"))
        .dropna()
        .selectExpr(
            "'service_date' AS filter_name",
            "index + 1 AS position",
            "string(day) AS option_value",
        )
    )
    return categorical_options.unionByName(date_range)


def build_claim_cube(
    claims: DataFrame, clients: DataFrame, funders: DataFrame
) -> DataFrame:
    """Aggregate claim amount and ``claim_count`` by month, status and the three filter dimensions.

    The cube can replace the claims in queries that only sum amounts, so changing the filter
    selection does not rescan the claims.
    """
    return (
        with_client_and_funder(claims, clients, funders)
        .groupBy(
            *DEFAULT_SELECTION_SIZES,
            "claim_status",
            month_start("claim_date").alias("claim_date"),
        )
        .agg(
            F.count("*").alias("claim_count"),
            F.sum("claim_amount").alias("claim_amount"),
        )
    )


def fill_filter_defaults(
    claims: DataFrame, **overrides: Sequence[str] | None
) -> ClaimFilter:
    """Default each unspecified selection to the first few values left by the preceding filters.

    An explicitly empty selection stays empty, which disables that filter.
    """
    selections = {}
    for name, size in DEFAULT_SELECTION_SIZES.items():
        selection = overrides.get(name)
        if selection is None:
            options = (
                ClaimFilter(**selections).apply(claims).select(name).dropna().distinct()
            )
            selection = [value for (value,) in options.orderBy(name).take(size)]
        selections[name] = tuple(selection)
    return ClaimFilter(**selections)
