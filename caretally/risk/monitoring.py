"""Backtesting and feature drift monitoring for the risk model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.operators.frames import create_literal_df, union_all
from caretally.operators.ranking import with_global_rank
from caretally.risk.features import CATEGORICAL_FEATURES, FEATURES, TARGET
from caretally.risk.model import fit
from caretally.risk.scoring import area_under_roc, is_trainable
from caretally.scratch import materialize
from caretally.session import run_in_parallel

BACKTEST_SCHEMA = (
    "quarter_start date, train_rows bigint, test_rows bigint, test_positives bigint,"
    " tp bigint, fp bigint, mean_score double, roc_auc double"
)
DRIFT_SCHEMA = (
    "feature string, baseline_rows bigint, current_rows bigint, bins bigint, psi double"
)

# These features get one bin per distinct value. The others are binned by baseline decile.
_BINNED_BY_VALUE = ("has_late_submission", "has_duplicate_flag", *CATEGORICAL_FEATURES)
_MIN_BIN_FRACTION = 0.0001
_MAX_CONCURRENT_FITS = 4


def backtest(features: DataFrame) -> DataFrame:
    """Evaluate each quarter's claims with a model trained only on earlier quarters.

    A quarter is skipped if its training set is too small or contains only one class.
    """
    quarter = F.trunc("claim_date", "quarter").alias("quarter")
    examples_df = materialize(
        features.groupBy(quarter, *FEATURES, TARGET).agg(F.count("*").alias("n"))
    )
    quarter_counts_df = examples_df.groupBy("quarter").agg(
        F.sum("n"), F.expr(f"sum(n * {TARGET})")
    )

    def evaluate_quarter(row: dict) -> dict:
        quarter_start = row["quarter_start"]
        model = fit(examples_df.filter(F.col("quarter") < quarter_start), "n")
        predictions_df = model.with_probability(
            examples_df.filter(F.col("quarter") == quarter_start)
        )
        metrics_df = predictions_df.selectExpr(
            f"sum(if(probability > 0.5, n * {TARGET}, 0)) AS tp",
            f"sum(if(probability > 0.5, n * (1 - {TARGET}), 0)) AS fp",
            "sum(n * probability) / sum(n) AS mean_score",
        )
        has_both_classes = 0 < row["test_positives"] < row["test_rows"]
        roc_auc = area_under_roc(predictions_df, "n") if has_both_classes else None
        return {**row, **metrics_df.first().asDict(), "roc_auc": roc_auc}

    evaluations = []
    train_rows = 0
    train_positives = 0
    for quarter_start, test_rows, test_positives in sorted(quarter_counts_df.collect()):
        if is_trainable(train_rows, train_positives):
            counts = {
                "train_rows": train_rows,
                "test_rows": test_rows,
                "test_positives": test_positives,
            }
            evaluations.append(
                partial(evaluate_quarter, {"quarter_start": quarter_start, **counts})
            )
        train_rows = train_rows + test_rows
        train_positives = train_positives + test_positives
    spark = features.sparkSession
    return create_literal_df(
        spark,
        run_in_parallel(spark, evaluations, _MAX_CONCURRENT_FITS),
        BACKTEST_SCHEMA,
    )


def compute_feature_drift(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two sets of claims.

    Returns no rows if either set is empty. As a rule of thumb, retrain when PSI exceeds 0.25.
    """
    tagged_dfs = [
        baseline_df.withColumn("old", F.lit(1)),
        current_df.withColumn("new", F.lit(1)),
    ]
    count_exprs = [F.count(name).alias(name) for name in ("old", "new")]
    examples_df = materialize(
        union_all(tagged_dfs).groupBy(*FEATURES).agg(*count_exprs)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("old", "new")]
    baseline_count, current_count = examples_df.agg(*sum_exprs).first()
    if not baseline_count or not current_count:
        return create_literal_df(baseline_df.sparkSession, [], DRIFT_SCHEMA)

    def count_by_value(columns: list[str], expr_template: str) -> DataFrame:
        values_df = examples_df.withColumns(
            {name: F.expr(expr_template.format(name)) for name in columns}
        )
        unpivoted_df = values_df.unpivot(["old", "new"], columns, "feature", "value")
        return unpivoted_df.groupBy("feature", "value").agg(*sum_exprs)

    numeric_features = [name for name in FEATURES if name not in _BINNED_BY_VALUE]
    # Cast to decimal first to remove floating-point error, so that exact ties round consistently.
    numeric_features = count_by_value(
        numeric_features, "round(cast({} AS decimal(20, 12)), 6)"
    )
    # The k-th decile is below a value exactly when k tenths of the baseline are. Each feature covers
    # the whole baseline, so preceding features offset the running total by a multiple of its size.
    sorted_features = sorted(set(FEATURES) - set(_BINNED_BY_VALUE))
    feature_offset = (
        F.array_position(F.lit(sorted_features), F.col("feature")) - 1
    ) * baseline_count
    deciles_df = (
        with_global_rank(numeric_features, ["feature", "value"], running_amount="old")
        .withColumn("below", F.col("running_total") - F.col("old") - feature_offset)
        .groupBy(
            "feature", F.expr(f"least(10 * below DIV {baseline_count}, 9) AS value")
        )
        .agg(*sum_exprs)
    )
    binned_dfs = [deciles_df, count_by_value(list(_BINNED_BY_VALUE), "string({})")]
    baseline_fraction = F.greatest(
        F.col("old") / baseline_count, F.lit(_MIN_BIN_FRACTION)
    )
    current_fraction = F.greatest(
        F.col("new") / current_count, F.lit(_MIN_BIN_FRACTION)
    )
    return (
        union_all(df.drop("value") for df in binned_dfs)
        .groupBy("feature")
        .agg(
            F.sum("old").alias("baseline_rows"),
            F.sum("new").alias("current_rows"),
            F.count("*").alias("bins"),
            F.sum(
                (current_fraction - baseline_fraction)
                * F.log(current_fraction / baseline_fraction)
            ).alias("psi"),
        )
    )
