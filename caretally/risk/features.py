"""Feature engineering and human-readable reason summaries for the claim risk model."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.numbers import clip, zero_if_null, percent, ratio
from caretally.functions.terms import hours_variance, is_rejected
from caretally.operators.enrichment import with_visit_columns
from caretally.operators.joins import lookup_join
from caretally.operators.ranking import with_global_rank
from caretally.scratch import checkpointed, materialize

NUMERIC_FEATURES = (
    "log_claim_amount",
    "claim_amount_per_hour",
    "hours_variance_pct",
    "has_late_submission",
    "has_duplicate_flag",
    "doc_delay_days",
)
CATEGORICAL_FEATURES = ("funding_type", "service_type")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
TARGET = "is_high_risk_target"

# Visit columns required to compute the features.
VISIT_COLUMNS = (
    "service_type",
    "completed_hours",
    "scheduled_hours",
    "documentation_delay_days",
)

# Numeric features are clipped to [-FEATURE_LIMIT, FEATURE_LIMIT].
FEATURE_LIMIT = 100

# Phrases used in the reason summary. Ranges are inclusive, and the first match is used.
DELAY_PHRASES = {
    (0, 0): "No delay",
    (1, 5): "Minor delay (1-5d)",
    (6, 15): "Moderate delay (6-15d)",
    (16, 100): "Severe delay (>15d)",
}
LATE_PHRASES = {True: "Late submission", False: "On-time"}
DUPLICATE_PHRASES = {True: "Duplicate candidate", False: "No duplicate flag"}
AMOUNT_PHRASES = {
    (0, 0): "Low value",
    (0, 200): "Medium value",
    (200, 500): "High value",
    (500, 10_000): "Very high value",
}
FUNDER_PHRASES = {
    "Provincial": "Provincial funder",
    "Federal": "Federal funder",
    "Municipal": "Municipal funder",
    "Private Insurance": "Private insurance",
    "Unknown": "Unknown funder",
}
NO_PHRASES = "Standard review"


def with_target(claims: DataFrame) -> DataFrame:
    """Add the target: 1 for a claim that was rejected or flagged as a duplicate, else 0."""
    is_high_risk = (is_rejected() | F.col("duplicate_candidate_flag")).eqNullSafe(True)
    return claims.withColumn(TARGET, is_high_risk.cast("int"))


def with_features(
    claims: DataFrame,
    visits: DataFrame,
    funders: DataFrame,
    extra_visit_columns: Sequence[str] = (),
) -> DataFrame:
    """Add the eight non-null features and the target to every claim.

    The duplicate flag is both a feature and part of the target. This target leakage is intentional,
    as flagged claims should always be reviewed, but it inflates the model's measured accuracy.
    """
    visit_columns = [*VISIT_COLUMNS, *extra_visit_columns]
    joined_df = lookup_join(
        with_visit_columns(claims, visits, visit_columns),
        funders,
        "funder_id",
        ["funding_type"],
    )
    numeric_exprs = {
        "log_claim_amount": F.log1p("claim_amount"),
        "claim_amount_per_hour": F.when(
            F.col("completed_hours") > 0, ratio("claim_amount", "completed_hours")
        ),
        "hours_variance_pct": percent(hours_variance(), "scheduled_hours"),
        "has_late_submission": F.col("submitted_late_flag").cast("int"),
        "has_duplicate_flag": F.col("duplicate_candidate_flag").cast("int"),
        "doc_delay_days": F.col("documentation_delay_days"),
    }
    clipped_exprs = {
        n: clip(zero_if_null(v), -FEATURE_LIMIT, FEATURE_LIMIT)
        for n, v in numeric_exprs.items()
    }
    categorical_exprs = {
        name: F.coalesce(name, F.lit("Unknown")) for name in CATEGORICAL_FEATURES
    }
    return with_target(joined_df.withColumns({**clipped_exprs, **categorical_exprs}))


def reason_summary() -> Column:
    """Build a model-independent text summary of risk factors from :func:`with_features` output."""

    def range_case_sql(expr: str, phrases: dict[tuple[int, int], str]) -> str:
        cases = (
            f"WHEN {expr} BETWEEN {low} AND {high} THEN '{text}'"
            for (low, high), text in phrases.items()
        )
        return f"CASE {' '.join(cases)} END"

    def value_case_sql(expr: str, phrases: dict) -> str:
        cases = (f"WHEN {value!r} THEN '{text}'" for value, text in phrases.items())
        return f"CASE {expr} {' '.join(cases)} END"

    reason_exprs = [
        range_case_sql("coalesce(documentation_delay_days, 0)", DELAY_PHRASES),
        value_case_sql("submitted_late_flag", LATE_PHRASES),
        value_case_sql("duplicate_candidate_flag", DUPLICATE_PHRASES),
        range_case_sql("claim_amount", AMOUNT_PHRASES),
        value_case_sql("funding_type", FUNDER_PHRASES),
    ]
    summary = F.concat_ws("; ", *map(F.expr, reason_exprs))
    return F.coalesce(F.nullif(summary, F.lit("")), F.lit(NO_PHRASES))


class Levels(NamedTuple):
    """Distinct values of the categorical features, with no limit on cardinality."""

    table: DataFrame
    """One row per ``feature`` and ``level``, with ``claim_rows`` and its sorted ``position``."""
    counts: dict[str, int]
    """Number of levels per feature."""

    def with_indexes(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_index``: the zero-based index of the row's level, in code-point order."""
        offset = 0
        for name in sorted(self.counts):
            index = (F.col("position") - offset - 1).cast("int")
            df = with_level_value(df, self.table, name, f"{name}_index", index)
            offset += self.counts[name]
        return df


def with_level_value(
    df: DataFrame, levels: DataFrame, feature: str, output_column: str, value: Column
) -> DataFrame:
    """Add ``value`` from ``levels`` by joining on each row's level; null if there is no match."""
    feature_levels = levels.filter(F.col("feature") == feature)
    lookup_df = feature_levels.select(
        F.col("level").alias(feature), value.alias(output_column)
    )
    return lookup_join(df, lookup_df, feature, [output_column])


def category_levels(features: DataFrame, copies: str = "1") -> Levels:
    """Return each categorical feature's levels. ``copies`` is SQL for a row's frequency weight."""
    frequencies = (
        features.withColumn("copies", F.expr(copies))
        .unpivot("copies", list(CATEGORICAL_FEATURES), "feature", "level")
        .groupBy("feature", "level")
        .agg(F.sum("copies").alias("claim_rows"))
    )
    levels_df = materialize(
        with_global_rank(frequencies, ["feature", "level"]).drop("row_count")
    )
    level_counts = levels_df.selectExpr(
        *(f"count_if(feature = '{n}') AS {n}" for n in CATEGORICAL_FEATURES)
    )
    return Levels(levels_df, level_counts.first().asDict())


def encode_categorical_features(features: DataFrame) -> DataFrame:
    """One-hot encode both categorical features as arrays, dropping the first level."""
    df = checkpointed(features.select("row_no", "claim_id", *CATEGORICAL_FEATURES))
    levels = category_levels(df)

    def one_hot_encode(name: str) -> Column:
        leading_zeros = f"{name}_index - 1"
        trailing_zeros = f"{levels.counts[name] - 1} - {name}_index"
        indicator = f"array_repeat(1, least({name}_index, 1))"
        return F.expr(
            f"concat(array_repeat(0, {leading_zeros}), {indicator}, array_repeat(0, {trailing_zeros}))"
        )

    return levels.with_indexes(df).select(
        *df.columns,
        one_hot_encode("funding_type").alias("funding_indicators"),
        one_hot_encode("service_type").alias("service_indicators"),
    )
