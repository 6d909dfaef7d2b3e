"""Risk model training, claim scoring, evaluation metrics and score summaries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.numbers import zero_if_null, ratio
from caretally.operators.frames import create_literal_df, union_all
from caretally.operators.ranking import get_top_n
from caretally.risk.features import (
    FEATURES,
    TARGET,
    reason_summary,
    with_features,
    with_target,
)
from caretally.risk.model import RiskModel, fit
from caretally.risk.split import stratify
from caretally.scratch import checkpointed
from caretally.session import run_in_parallel

MIN_CLAIMS = 10

# Inclusive upper bound on the rounded score for each band.
RISK_BANDS = {"Low": 0.35, "Medium": 0.65, "High": 1.0}

SCORES_SCHEMA = (
    "row_no bigint, claim_id string, client_id string, funder_id string,"
    " claim_amount decimal(10,2), claim_status string, risk_score double, risk_band string,"
    " reason_summary string, is_high_risk_target int"
)
METRICS_SCHEMA = (
    "precision double, recall double, f1 double, roc_auc double, train_samples bigint,"
    " test_samples bigint, positive_class_count bigint, negative_class_count bigint,"
    " feature_count int, tn bigint, fp bigint, fn bigint, tp bigint"
)

_DISPLAY_COLUMNS = (
    "row_no",
    "claim_id",
    "client_id",
    "funder_id",
    "claim_amount",
    "claim_status",
)
_EXPLANATION_COLUMNS = (
    "documentation_delay_days",
    "submitted_late_flag",
    "duplicate_candidate_flag",
)


class NoModelError(ValueError):
    """Raised when there are too few claims, or only one target class, to fit a model."""


def with_scores(features: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``risk_score`` (the probability rounded to four decimals) and its ``risk_band``."""
    scored_df = model.with_probability(features).withColumn(
        "risk_score", F.round("probability", 4)
    )
    band_exprs = (
        F.when(F.col("risk_score") <= max_score, band)
        for band, max_score in RISK_BANDS.items()
    )
    return scored_df.withColumn("risk_band", F.coalesce(*band_exprs)).drop(
        "probability"
    )


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its input claims, and the predicate that selects the test set."""

    model: RiskModel
    claims: DataFrame
    is_test: Column

    def scores(self) -> DataFrame:
        """Score both training and test claims with :func:`scored_claims`."""
        return scored_claims(self.claims, self.model)

    def metrics(self) -> DataFrame:
        """Evaluate the model on the test set and return one row in ``METRICS_SCHEMA``."""
        predictions_df = self.model.with_probability(self.claims).select(
            self.is_test.alias("is_test"), TARGET, "probability"
        )
        counts = predictions_df.selectExpr(
            "count_if(NOT is_test) AS train_samples",
            "count_if(is_test) AS test_samples",
            f"count_if({TARGET} = 1) AS positive_class_count",
            f"count_if({TARGET} = 0) AS negative_class_count",
            f"count_if(is_test AND {TARGET} = 0 AND probability <= 0.5) AS tn",
            f"count_if(is_test AND {TARGET} = 0 AND probability > 0.5) AS fp",
            f"count_if(is_test AND {TARGET} = 1 AND probability <= 0.5) AS fn",
            f"count_if(is_test AND {TARGET} = 1 AND probability > 0.5) AS tp",
        )
        counts, roc_auc = run_in_parallel(
            predictions_df.sparkSession,
            [counts.first, partial(area_under_roc, predictions_df.filter("is_test"))],
        )
        row = {**counts.asDict(), "feature_count": len(FEATURES)}
        if counts.tp + counts.fn and counts.tn + counts.fp:
            row["roc_auc"] = round(roc_auc, 4)
        metric_exprs = {
            "precision": ratio("tp", F.expr("tp + fp")),
            "recall": ratio("tp", F.expr("tp + fn")),
            "f1": ratio(F.expr("2 * tp"), F.expr("2 * tp + fp + fn")),
        }
        return create_literal_df(
            self.claims.sparkSession, [row], METRICS_SCHEMA
        ).withColumns(
            {
                name: F.round(zero_if_null(expr), 4)
                for name, expr in metric_exprs.items()
            }
        )


def area_under_roc(judged: DataFrame, copies: str = "1") -> float:
    """Compute ROC AUC from ``probability``, weighting rows by ``copies``. Ties count as half."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=TARGET, weightCol="weight", numBins=0
    )
    return evaluator.evaluate(judged.withColumn("weight", F.expr(copies)))


def train(claims: DataFrame, visits: DataFrame, funders: DataFrame) -> TrainingResult:
    """Fit the model using a stratified 75/25 train/test split.

    Features are checkpointed once and reused for training, scoring and evaluation. The split needs
    only a few claim columns and no features, so it is computed concurrently.
    """
    required_columns = [*_DISPLAY_COLUMNS, *_EXPLANATION_COLUMNS, *FEATURES, TARGET]
    features = with_features(claims, visits, funders).select(required_columns)
    features, split = run_in_parallel(
        claims.sparkSession,
        [partial(checkpointed, features), partial(stratify, with_target(claims))],
    )
    _require_trainable(split.class_sizes)
    return TrainingResult(fit(features.filter(~split.is_test)), features, split.is_test)


def fit_on_all(claims: DataFrame, visits: DataFrame, funders: DataFrame) -> RiskModel:
    """Fit the model on all claims with no holdout, for interpretation rather than evaluation."""
    _require_trainable(dict(with_target(claims).groupBy(TARGET).count().collect()))
    return fit(with_features(claims, visits, funders))


def scored_claims(features: DataFrame, model: RiskModel) -> DataFrame:
    """Return each claim's risk score, band and reasons in ``SCORES_SCHEMA``."""
    return with_scores(features, model).select(
        *_DISPLAY_COLUMNS,
        "risk_score",
        "risk_band",
        reason_summary().alias("reason_summary"),
        TARGET,
    )


def get_top_claims_for_review(scores: DataFrame, limit: int) -> DataFrame:
    """Return the highest-risk claims for analysts to review first."""
    review_df = scores.drop("claim_status", TARGET)
    return get_top_n(review_df, limit, [F.desc("risk_score"), "claim_id", "row_no"])


def compute_band_distribution(scores: DataFrame) -> DataFrame:
    """Compute the claim count, high-risk count and score range for each of the three bands."""
    bands_df = create_literal_df(
        scores.sparkSession, ({"risk_band": b} for b in RISK_BANDS), "risk_band string"
    )
    all_bands_window = Window.partitionBy()
    return (
        union_all([scores, bands_df])
        .groupBy("risk_band")
        .agg(
            F.count("risk_score").alias("claim_count"),
            F.count_if(F.col(TARGET) == 1).alias("target_count"),
            F.min("risk_score").alias("min_score"),
            F.max("risk_score").alias("max_score"),
        )
        .withColumn("total_claims", F.sum("claim_count").over(all_bands_window))
        .filter("total_claims > 0")
    )


def is_trainable(row_count: int, positive_count: int) -> bool:
    """Return whether there are enough claims to fit a model and both classes are present."""
    return row_count >= MIN_CLAIMS and 0 < positive_count < row_count


def _require_trainable(class_sizes: Mapping[int, int]) -> None:
    row_count = sum(class_sizes.values())
    positive_count = class_sizes.get(1, 0)
    if not is_trainable(row_count, positive_count):
        raise NoModelError(
            f"No risk model can be fitted on {row_count} claims of which {positive_count} are high risk:"
            f" it takes at least {MIN_CLAIMS} claims, and some of each kind."
        )
