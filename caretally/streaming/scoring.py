"""Streaming risk scoring for claim changes."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.operators.cleaning import valid_rows
from caretally.operators.joins import lookup_join, filter_by_batch_keys
from caretally.operators.versions import latest
from caretally.plans.risk import MODEL_TABLE, load_model_inputs
from caretally.risk.features import VISIT_COLUMNS, with_features
from caretally.risk.model import RiskModel
from caretally.risk.scoring import NoModelError, train, with_scores
from caretally.schema import CLAIMS, FUNDERS, VISITS
from caretally.scratch import materialize
from caretally.session import run_in_parallel
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore, Transaction
from caretally.streaming.feeds import Pace, changes_of, follow, read_feeds, record_once

log = logging.getLogger(__name__)

SCORES = "claim_change_scores"
SCORE_COLUMNS = {
    "change_no": "bigint",
    "claim_id": "string",
    "service_type": "string",
    "risk_score": "double",
    "risk_band": "string",
    "visit_change_no": "bigint",
}

# State tables with the scoring inputs of every visit version and claim change, sorted by visit_id.
_VISIT_VERSIONS = "scoring_visit_versions"
_CLAIM_CHANGES = "scoring_claim_changes"
_VISIT_CHANGE_COLUMNS = ["change_no", "visit_id", *VISIT_COLUMNS]
_CLAIM_CHANGE_COLUMNS = [
    "change_no",
    *(name for name in CLAIMS.columns if name != "rejection_reason"),
]


def stream_claim_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score each valid claim change with the model saved in ``output_dir``.

    If no model exists, one is trained on the export and saved. Each claim is scored against the
    latest known version of its visit. When a newer version arrives, a score with a higher
    ``visit_change_no`` is appended and supersedes the previous one. Returns the latest score
    for each change.
    """
    sources = Sources(spark, source_dir)
    store = TableStore(spark, output_dir)
    with store.transaction() as transaction:
        transaction.create(SCORES, SCORE_COLUMNS)
        if MODEL_TABLE not in transaction:
            try:
                transaction.replace(
                    MODEL_TABLE, train(*load_model_inputs(sources)).model.to_table()
                )
            except NoModelError as error:
                log.warning("%s", error)
                return _get_latest_scores(transaction.read(SCORES))
        if _VISIT_VERSIONS not in transaction:
            _bootstrap_from_export(transaction, sources)

    model = RiskModel.from_table(store.read(MODEL_TABLE))
    funders_df = materialize(sources.current(FUNDERS))
    feeds_df = read_feeds(spark, source_dir, [VISITS, CLAIMS], pace)
    follow(
        feeds_df,
        store,
        SCORES,
        partial(_score_batch, model=model, funders=funders_df),
        pace,
    )
    return _get_latest_scores(store.read(SCORES))


def _get_latest_scores(scores_df: DataFrame) -> DataFrame:
    return latest(scores_df, "change_no", order="visit_change_no").drop(
        "visit_change_no"
    )


def _bootstrap_from_export(stored: Transaction, sources: Sources) -> None:
    column_types = {"change_no": "bigint", **VISITS.columns, **CLAIMS.columns}
    for table, columns in (
        (_VISIT_VERSIONS, _VISIT_CHANGE_COLUMNS),
        (_CLAIM_CHANGES, _CLAIM_CHANGE_COLUMNS),
    ):
        stored.create(
            table, {name: column_types[name] for name in columns}, sort_by=["visit_id"]
        )
    stored.append(
        _VISIT_VERSIONS, sources.current(VISITS).withColumn("change_no", F.lit(None))
    )


def _score_batch(
    stored: Transaction, changes: DataFrame, model: RiskModel, funders: DataFrame
) -> None:
    existing_claims_df = stored.read(_CLAIM_CHANGES)
    visits_df, claims_df = (
        valid_rows(changes_of(changes, source), source) for source in (VISITS, CLAIMS)
    )
    new_visits_df, new_claims_df = run_in_parallel(
        stored.spark,
        [
            partial(
                record_once,
                stored,
                _VISIT_VERSIONS,
                visits_df.select(_VISIT_CHANGE_COLUMNS),
            ),
            partial(
                record_once,
                stored,
                _CLAIM_CHANGES,
                claims_df.select(_CLAIM_CHANGE_COLUMNS),
            ),
        ],
    )
    visit_versions_df = filter_by_batch_keys(
        stored.read(_VISIT_VERSIONS), changes, ["visit_id"]
    )
    latest_visits_df = latest(visit_versions_df, "visit_id", order="change_no")
    updated_visits_df = latest_visits_df.join(new_visits_df, "change_no", "semi")
    scored_claims_df = filter_by_batch_keys(
        existing_claims_df, new_visits_df, ["visit_id"]
    )
    to_score_df = new_claims_df.unionByName(
        lookup_join(scored_claims_df, updated_visits_df, "visit_id", how="semi")
    )
    latest_visits_df = latest_visits_df.withColumnRenamed(
        "change_no", "visit_change_no"
    )
    features_df = with_features(
        to_score_df, latest_visits_df, funders, ["visit_change_no"]
    )
    stored.append(SCORES, with_scores(features_df, model))
