from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caretally.plans import reports, risk
from caretally.risk import monitoring, scoring, split
from caretally.risk.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    TARGET,
)
from caretally.risk.model import RiskModel, fit
from caretally.sources.store import TableStore
from caretally.streaming.scoring import stream_claim_scoring
from tests.support import area_under_roc, collect_as_dict, values, write_sources


def fit_reference_model(train_pdf: pd.DataFrame):
    """Fit a logistic regression by Newton's method; return coefficients and a scoring function."""
    numeric = train_pdf[list(NUMERIC_FEATURES)]
    levels = [
        (name, level) for name in CATEGORICAL_FEATURES for level in set(train_pdf[name])
    ]

    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        scaled = (pdf[numeric.columns] - numeric.mean()) / numeric.std(ddof=0).replace(
            0, 1
        )
        indicators = [pdf[name] == level for name, level in levels]
        return np.column_stack([np.ones(len(pdf)), scaled, *indicators]).astype(float)

    x = build_design_matrix(train_pdf)
    y = train_pdf[TARGET].to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * (weights * p * (1 - p))) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta)
    terms = [(name, None) for name in NUMERIC_FEATURES] + levels
    return dict(zip(terms, beta[1:])), lambda df: 1 / (
        1 + np.exp(-build_design_matrix(df) @ beta)
    )


@pytest.fixture(scope="module")
def run(spark, sample_dir, tmp_path_factory):
    """Run the risk model on the sample data and collect each claim's features, split and score."""
    output_dir = str(tmp_path_factory.mktemp("risk"))
    scores = risk.risk_model_run(spark, sample_dir, output_dir)
    df = (
        risk.claim_risk_features(spark, sample_dir)
        .join(
            risk.stratified_claim_split(spark, sample_dir).select("row_no", "split"),
            "row_no",
        )
        .join(scores.select("row_no", "risk_score", "risk_band"), "row_no", "left")
    )
    return SimpleNamespace(
        store=TableStore(spark, output_dir), scores=scores, claims=df.toPandas()
    )


@pytest.mark.parametrize(
    ("rows", "positives"), [(0, 0), (1, 1), (11, 2), (60_003, 20_001)]
)
def test_split_holds_out_25_percent_per_class_regardless_of_partitioning(
    spark, rows, positives
):
    claims = spark.range(rows).selectExpr(
        "id * 7 AS row_no", f"int(id < {positives}) AS {TARGET}"
    )
    test_rows = values(
        split.with_split(claims).where("split = 'test'"), TARGET, "row_no"
    )

    test_counts = Counter(label for label, _ in test_rows)
    assert abs(test_counts[1] - positives / 4) <= 0.5
    assert abs(test_counts[0] - (rows - positives) / 4) <= 0.5
    shuffled = split.with_split(claims.repartition(5)).where("split = 'test'")
    assert values(shuffled, TARGET, "row_no") == test_rows


def test_split_is_evenly_distributed_and_depends_on_seed(spark):
    claims = spark.range(4000).selectExpr("id AS row_no", f"0 AS {TARGET}")
    ids1, ids2 = (
        values(claims.where(split.held_out(claims, seed=s)), "row_no") for s in (42, 43)
    )
    assert all(200 < count < 300 for count in Counter(n // 1000 for n in ids1).values())
    assert len(set(ids1) & set(ids2)) < 350


def test_scores_match_reference_model_fitted_on_training_set(run):
    _, predict = fit_reference_model(run.claims[run.claims.split == "train"])
    assert run.claims.risk_score.to_numpy() == pytest.approx(
        predict(run.claims), abs=5e-4
    )
    assert area_under_roc(run.claims.risk_score, run.claims[TARGET]) >= 0.78


def test_scores_have_expected_risk_bands_and_reasons(spark, sample_dir, run):
    score = run.claims.risk_score
    bands = np.select([score <= 0.35, score <= 0.65], ["Low", "Medium"], "High")
    assert list(run.claims.risk_band) == list(bands)
    reasons = risk.claim_risk_reasons(spark, sample_dir)
    assert values(run.scores, *reasons.columns) == values(reasons)


def test_saved_metrics_match_saved_model_on_test_set(spark, run):
    model = RiskModel.from_table(run.store.read("risk_model"))
    test_df = spark.createDataFrame(run.claims[run.claims.split == "test"])
    scored = (
        model.with_probability(test_df)
        .withColumnRenamed("probability", "chance")
        .toPandas()
    )
    assert scored.chance.to_numpy() == pytest.approx(
        scored.risk_score.to_numpy(), abs=5.1e-5
    )

    confusion_matrix = Counter(zip(scored[TARGET], scored.chance > 0.5))
    tn, fp, fn, tp = (
        confusion_matrix[label, pred] for label in (0, 1) for pred in (False, True)
    )
    positives = run.claims[TARGET].sum()
    assert run.store.read("risk_model_metrics").first().asDict() == pytest.approx(
        {
            "precision": tp / (tp + fp),
            "recall": tp / (tp + fn),
            "f1": 2 * tp / (2 * tp + fp + fn),
            "roc_auc": area_under_roc(scored.chance, scored[TARGET]),
            "train_samples": len(run.claims) - len(scored),
            "test_samples": len(scored),
            "positive_class_count": positives,
            "negative_class_count": len(run.claims) - positives,
            "feature_count": 8,
            **{"tn": tn, "fp": fp, "fn": fn, "tp": tp},
        },
        abs=5.1e-5,
    )


def test_unseen_category_does_not_contribute_to_score(spark, run):
    model = RiskModel.from_table(run.store.read("risk_model"))
    unseen = run.claims.head(50).assign(service_type="Never seen")
    _, predict = fit_reference_model(run.claims[run.claims.split == "train"])
    scored = scoring.with_scores(spark.createDataFrame(unseen), model).toPandas()
    assert len(scored) == 50
    assert scored.risk_score.to_numpy() == pytest.approx(predict(scored), abs=5e-4)


def test_top_claims_for_review_and_band_distribution(run):
    sort_cols = ["risk_score", "claim_id", "row_no"]
    expected = run.claims.sort_values(sort_cols, ascending=[False, True, True]).head(50)
    actual = collect_as_dict(
        scoring.get_top_claims_for_review(run.scores, 50), "position", "row_no"
    )
    assert (
        actual == dict(enumerate(expected.row_no, 1)) and expected[TARGET].sum() >= 45
    )

    bands = scoring.compute_band_distribution(run.scores)
    assert values(bands) == [
        (
            band,
            len(df),
            df[TARGET].sum(),
            df.risk_score.min(),
            df.risk_score.max(),
            len(run.claims),
        )
        for band, df in run.claims.groupby("risk_band")
    ]
    only_low = scoring.compute_band_distribution(
        run.scores.where(F.col("risk_band") == "Low")
    )
    assert collect_as_dict(only_low, "risk_band", "claim_count", "max_score")[
        "High"
    ] == (0, None)


def test_claim_without_risk_reasons_defaults_to_standard_review(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        claims=[
            {
                "claim_amount": 10_001,
                "submitted_late_flag": None,
                "duplicate_candidate_flag": None,
            }
        ],
        service_visits=[{"documentation_delay_days": -1}],
        funders=[{"funding_type": "Charitable"}],
    )
    assert values(risk.claim_risk_reasons(spark, source_dir), "reason_summary") == [
        "Standard review"
    ]


def write_minimal_training_sources(source_dir) -> str:
    """Write the smallest trainable dataset, with mostly constant features and a blank level."""
    claims = [
        {"claim_amount": 7 * n, "claim_status": "Rejected" * (n > 6)} for n in range(10)
    ]
    return write_sources(
        source_dir, claims=claims, service_visits=[{"service_type": ""}]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", None])
def test_odds_ratios_match_reference_model(spark, request, tmp_path, tables):
    source_dir = (
        request.getfixturevalue(tables)
        if tables
        else write_minimal_training_sources(tmp_path)
    )
    claims = risk.claim_risk_features(spark, source_dir).toPandas()
    coefficients, _ = fit_reference_model(claims)
    del coefficients["has_duplicate_flag", None]

    rows = risk.risk_model_odds_ratios(spark, source_dir).collect()

    assert sorted((row.feature, row.level) for row in rows) == sorted(coefficients)
    for row in rows:
        baseline, row_count = 0.0, len(claims)
        if row.level is not None:
            level_counts = Counter(claims[row.feature])
            baseline = coefficients[
                row.feature, max(sorted(level_counts), key=level_counts.get)
            ]
            row_count = level_counts[row.level]
        expected = np.exp(coefficients[row.feature, row.level] - baseline)
        assert (row.odds_ratio, row.claim_rows) == (
            pytest.approx(expected, rel=0.005),
            row_count,
        )


def test_rare_level_coefficient_matches_reference_model(spark):
    claims = spark.range(300_000).selectExpr(
        *(f"0 AS {name}" for name in NUMERIC_FEATURES),
        "'Federal' AS funding_type",
        "CASE WHEN id = 1 THEN 'rare' WHEN id % 50 = 0 THEN 'risky' ELSE string(id % 3) END"
        " AS service_type",
        f"int(id % 7 < if(id % 50 = 0, 6, 1)) AS {TARGET}",
    )
    expected, _ = fit_reference_model(claims.toArrow().to_pandas())
    for term in fit(claims).levels.where("feature = 'service_type'").collect():
        assert term.coefficient == pytest.approx(
            expected[term.feature, term.level], abs=0.005
        )


def test_roc_auc_is_null_for_single_class_test_set(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, claims=[{"claim_status": "Rejected"}] + [{}] * 11
    )
    metrics = risk.risk_model_evaluation(spark, source_dir).first()
    assert (metrics.roc_auc, metrics.recall, metrics.test_samples) == (None, 0.0, 3)


@pytest.mark.parametrize(
    "claims",
    [[{}] * 8 + [{"claim_status": "Rejected"}], [{}] * 20],
    ids=["nine", "one class"],
)
def test_untrainable_data_returns_no_rows_and_logs_reason(
    spark, tmp_path, caplog, run, claims
):
    source_dir = write_sources(tmp_path, claims=claims, claim_updates=[{}])
    jobs = [
        risk.risk_model_run,
        risk.risk_model_evaluation,
        risk.risk_model_odds_ratios,
        risk.top_risk_claims,
        risk.risk_band_distribution,
        stream_claim_scoring,
    ]
    results = [job(spark, source_dir) for job in jobs]
    assert all(result.isEmpty() for result in results)
    assert results[0].dtypes == run.scores.dtypes
    assert caplog.text.count("No risk model can be fitted") == len(jobs)


def test_supports_high_cardinality_categorical_feature(spark, tmp_path):
    ids = range(1, 30_001)
    source_dir = write_sources(
        tmp_path / "in",
        service_visits=[{"service_type": f"type {n:05d}"} for n in ids],
        claims=[
            {"visit_id": f"V{n}", "duplicate_candidate_flag": n % 5 == 0} for n in ids
        ],
    )
    sample = risk.risk_category_indicators(spark, source_dir).where(
        "row_no IN (1, 2, 30000)"
    )
    assert collect_as_dict(
        sample, "row_no", "funding_indicators", "service_indicators"
    ) == {
        1: ([], [0] * 29_999),
        2: ([], [1] + [0] * 29_998),
        30_000: ([], [0] * 29_998 + [1]),
    }
    reports.exceptions_report(spark, source_dir, str(tmp_path / "out"))
    report = TableStore(spark, str(tmp_path / "out")).snapshot()
    assert len(report.names) == 6 and report.read("top_risk_claims").count() == 50
    bands = collect_as_dict(
        report.read("risk_band_distribution"), "risk_band", "claim_count"
    )
    assert bands == {"Low": 24_000, "Medium": 0, "High": 6000}


def test_reports_use_saved_model_without_refitting(
    spark, sample_dir, run, tmp_path, monkeypatch
):
    monkeypatch.delattr(scoring, "fit")
    model_kwargs = {"model_dir": run.store.folder.root}
    expected = values(scoring.get_top_claims_for_review(run.scores, 50))
    assert values(risk.top_risk_claims(spark, sample_dir, **model_kwargs)) == expected
    bands = risk.risk_band_distribution(spark, sample_dir, **model_kwargs)
    assert values(bands) == values(scoring.compute_band_distribution(run.scores))
    reports.exceptions_report(spark, sample_dir, str(tmp_path), **model_kwargs)
    assert values(TableStore(spark, str(tmp_path)).read("top_risk_claims")) == expected


def test_backtest_matches_reference_model_fitted_on_prior_quarters(
    spark, sample_dir, run
):
    dates = pd.read_parquet(
        f"{sample_dir}/claims.parquet", columns=["row_no", "claim_date"]
    )
    claims = run.claims.merge(dates)
    quarter = pd.to_datetime(claims.claim_date).dt.to_period("Q").dt.start_time.dt.date

    rows = sorted(risk.risk_model_backtest(spark, sample_dir).collect())

    assert [row.quarter_start for row in rows] == sorted(set(quarter))[1:]
    for row in rows:
        train = claims[quarter < row.quarter_start]
        test = claims[quarter == row.quarter_start]
        scores = pd.Series(fit_reference_model(train)[1](test), test.index)
        assert row[1:4] == (len(train), len(test), test[TARGET].sum())
        assert row.mean_score == pytest.approx(scores.mean(), abs=1e-3)
        assert row.roc_auc == pytest.approx(
            area_under_roc(scores, test[TARGET]), abs=1e-3
        )
        for count, label in ((row.tp, 1), (row.fp, 0)):
            class_scores = scores[test[TARGET] == label]
            assert (class_scores > 0.501).sum() <= count <= (class_scores > 0.499).sum()


def test_drift_psi_uses_baseline_deciles(spark, run):
    baseline = run.claims[:5003]
    current = run.claims[run.claims.risk_band == "High"]
    dfs = (spark.createDataFrame(pdf[list(FEATURES)]) for pdf in (baseline, current))

    actual = collect_as_dict(
        monitoring.compute_feature_drift(*dfs), "feature", "current_rows", "bins", "psi"
    )

    for name in FEATURES:
        bins = [pdf[name] for pdf in (baseline, current)]
        if name in NUMERIC_FEATURES and not name.startswith("has_"):
            bins = [
                np.sign(col) * np.floor(np.abs(col) * 1e6 + 0.500001) for col in bins
            ]
            bin_edges = np.sort(bins[0])[[-(-k * 5003 // 10) - 1 for k in range(1, 10)]]
            bins = [pd.Series(np.searchsorted(bin_edges, col)) for col in bins]
        proportions = pd.concat(
            [col.value_counts(normalize=True) for col in bins], axis=1
        )
        baseline_dist, current_dist = (
            proportions.fillna(0).clip(lower=0.0001).to_numpy().T
        )
        psi = (current_dist - baseline_dist) @ np.log(current_dist / baseline_dist)
        assert actual[name] == pytest.approx((len(current), len(baseline_dist), psi))


def test_drift_uses_latest_claim_and_visit_versions(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        claims=[{}, {}],
        service_visits=[{}],
        claim_updates=[{"claim_amount": 5000}, {}],
        visit_updates=[{"service_type": "New"}],
    )
    drift = risk.risk_feature_drift(spark, source_dir)
    expected = dict.fromkeys(FEATURES, (2, 1, 1, 0.0))
    expected["service_type"] = pytest.approx((2, 1, 2, 2 * 0.9999 * np.log(10_000)))
    assert collect_as_dict(drift, *drift.columns) == expected
