"""Jobs and queries for the claim-review risk model.

If a model cannot be trained, they log the reason and return an empty DataFrame. Those that accept
``model_dir`` load the model saved there by :func:`risk_model_run`, and train only if it is omitted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.operators.cleaning import valid_rows
from caretally.operators.frames import create_literal_df, union_all
from caretally.operators.versions import latest
from caretally.risk import features, monitoring, scoring, split
from caretally.risk.features import FEATURES, TARGET
from caretally.risk.model import ODDS_RATIOS_SCHEMA, RiskModel
from caretally.schema import CLAIMS, FUNDERS, VISITS
from caretally.session import run_in_parallel
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore

log = logging.getLogger(__name__)

MODEL_TABLE = "risk_model"
SCORES_TABLE = "risk_scores"
REVIEW_LIST_SIZE = 50


def load_model_inputs(sources: Sources) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the valid claims, plus the current visits and funders used as lookup tables."""
    return sources.valid(CLAIMS), sources.current(VISITS), sources.current(FUNDERS)


def claim_risk_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the model's eight bounded features and its target for every valid claim."""
    claims = features.with_features(*load_model_inputs(Sources(spark, source_dir)))
    return claims.select("row_no", "claim_id", *FEATURES, TARGET)


def risk_category_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hot encode each claim's funding type and service type, dropping the first level."""
    claims = features.with_features(*load_model_inputs(Sources(spark, source_dir)))
    return features.encode_categorical_features(claims)


def claim_risk_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a human-readable summary of the risk factors for every valid claim."""
    claims = features.with_features(*load_model_inputs(Sources(spark, source_dir)))
    return claims.select(
        "row_no", "claim_id", features.reason_summary().alias("reason_summary")
    )


def stratified_claim_split(
    spark: SparkSession, source_dir: str, seed: int = split.SEED
) -> DataFrame:
    """Assign valid claims to a deterministic 75/25 train/test split, stratified by target."""
    claims = features.with_target(Sources(spark, source_dir).valid(CLAIMS))
    return split.with_split(claims.select("row_no", "claim_id", TARGET), seed=seed)


def risk_model_run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the model, and publish it together with its metrics and every claim's score.

    Writes ``risk_model``, ``risk_model_metrics`` and ``risk_scores``, and returns the scores. If a
    model cannot be trained, previously published tables are left unchanged.
    """

    def train_and_publish() -> DataFrame:
        training = scoring.train(*load_model_inputs(Sources(spark, source_dir)))
        with TableStore(spark, output_dir).transaction() as txn:
            scores, *_ = run_in_parallel(
                spark,
                [
                    lambda: txn.replace(SCORES_TABLE, training.scores()),
                    lambda: txn.replace("risk_model_metrics", training.metrics()),
                    lambda: txn.replace(MODEL_TABLE, training.model.to_table()),
                ],
            )
        log.info(
            "Claims per risk band: %s",
            dict(scores.groupBy("risk_band").count().collect()),
        )
        return scores

    return _run_or_empty_if_no_model(spark, scoring.SCORES_SCHEMA, train_and_publish)


def risk_model_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate the model on the test set: precision, recall, F1, ROC-AUC and confusion matrix."""
    inputs = load_model_inputs(Sources(spark, source_dir))
    return _run_or_empty_if_no_model(
        spark, scoring.METRICS_SCHEMA, lambda: scoring.train(*inputs).metrics()
    )


def risk_model_odds_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the model on all claims and return each feature's odds ratio."""
    inputs = load_model_inputs(Sources(spark, source_dir))
    return _run_or_empty_if_no_model(
        spark, ODDS_RATIOS_SCHEMA, lambda: scoring.fit_on_all(*inputs).odds_ratios()
    )


def risk_model_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest the model by evaluating on each quarter after training on all earlier claims."""
    return monitoring.backtest(
        features.with_features(*load_model_inputs(Sources(spark, source_dir)))
    )


def risk_feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure feature drift between the exported claims and those in the change feed."""
    sources = Sources(spark, source_dir)
    feed_claims = latest(
        valid_rows(sources.changes(CLAIMS), CLAIMS), "claim_id", order="change_no"
    )
    visit_versions = union_all(
        [sources.valid(VISITS), valid_rows(sources.changes(VISITS), VISITS)]
    )
    # Exported rows have a null change_no, which sorts first, so feed changes take precedence.
    visit_versions = visit_versions.withColumn(
        "version", F.struct("change_no", "row_no")
    )
    latest_visits = latest(visit_versions, "visit_id", order="version")
    return monitoring.compute_feature_drift(
        features.with_features(*load_model_inputs(sources)),
        features.with_features(feed_claims, latest_visits, sources.current(FUNDERS)),
    )


def claim_scores(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every valid claim, without publishing anything."""
    inputs = load_model_inputs(Sources(spark, source_dir))
    if model_dir:
        model = RiskModel.from_table(TableStore(spark, model_dir).read(MODEL_TABLE))
        return scoring.scored_claims(features.with_features(*inputs), model)
    return _run_or_empty_if_no_model(
        spark, scoring.SCORES_SCHEMA, lambda: scoring.train(*inputs).scores()
    )


def top_risk_claims(
    spark: SparkSession,
    source_dir: str,
    count: int = REVIEW_LIST_SIZE,
    model_dir: str | None = None,
) -> DataFrame:
    """List the claims that analysts should review first."""
    return scoring.get_top_claims_for_review(
        claim_scores(spark, source_dir, model_dir), count
    )


def risk_band_distribution(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count the total claims and the actual high-risk claims in each risk band."""
    return scoring.compute_band_distribution(claim_scores(spark, source_dir, model_dir))


def _run_or_empty_if_no_model(
    spark: SparkSession, schema: str, job: Callable[[], DataFrame]
) -> DataFrame:
    try:
        return job()
    except scoring.NoModelError as exc:
        log.warning("%s", exc)
        return create_literal_df(spark, [], schema)
