"""A class-balanced logistic regression, fitted with Spark ML and scored with plain SQL.

A fitted model is a list of terms, including preprocessing parameters, saved as a human-readable
table. Batch and streaming scoring both use a column expression for the numeric features and a
lookup join per categorical feature, so there is no limit on cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.operators.frames import create_literal_df, union_all
from caretally.operators.joins import lookup_join
from caretally.risk.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    TARGET,
    category_levels,
    with_level_value,
)
from caretally.scratch import checkpointed, materialize
from caretally.session import run_in_parallel

# Inverse L2 regularization strength: weights total log loss against 0.5 * sum(coefficient^2).
LOSS_WEIGHT = 1.0
MAX_ITERATIONS = 2000

# Below this many examples per task, task startup overhead exceeds the cost of an iteration.
_EXAMPLES_PER_TASK = 100_000

_INTERCEPT = "intercept"
_TERMS_SCHEMA = (
    "feature string, level string, coefficient double, claim_rows bigint,"
    " center double, scale double"
)
ODDS_RATIOS_SCHEMA = (
    "feature string, level string, odds_ratio double, claim_rows bigint"
)


@dataclass(frozen=True)
class Term:
    """A model term: the intercept or a standardized numeric feature."""

    feature: str
    coefficient: float
    claim_rows: int
    center: float = 0.0
    scale: float = 1.0


@dataclass(frozen=True, eq=False)
class RiskModel:
    """A fitted logistic regression model."""

    terms: Mapping[str, Term]
    levels: DataFrame
    """The ``coefficient`` and ``claim_rows`` of each categorical ``feature`` and ``level``."""

    @classmethod
    def from_table(cls, table: DataFrame) -> RiskModel:
        """Load a model from the output of :meth:`to_table`."""
        terms = table.filter("level IS NULL").drop("level").collect()
        levels = table.filter("level IS NOT NULL").drop("center", "scale")
        return cls({row.feature: Term(**row.asDict()) for row in terms}, levels)

    def to_table(self) -> DataFrame:
        """Serialize the model to a DataFrame with one row per term and per level."""
        spark = self.levels.sparkSession
        terms = map(asdict, self.terms.values())
        return union_all([create_literal_df(spark, terms, _TERMS_SCHEMA), self.levels])

    def with_probability(self, features: DataFrame) -> DataFrame:
        """Add the ``probability`` of high risk. Unseen levels contribute 0 to the log-odds."""
        log_odds = F.lit(self.terms[_INTERCEPT].coefficient)
        df = features
        for term in map(self.terms.get, NUMERIC_FEATURES):
            log_odds += (F.col(term.feature) - term.center) * (
                term.coefficient / term.scale
            )
        for name in CATEGORICAL_FEATURES:
            df = with_level_value(
                df, self.levels, name, f"_{name}", F.col("coefficient")
            )
            log_odds += F.coalesce(f"_{name}", F.lit(0.0))
        return df.select(
            *features.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
        )

    def odds_ratios(self) -> DataFrame:
        """Return odds ratios per standard deviation (numeric) or vs. the most frequent level.

        The duplicate flag is excluded: it implies the target, so its odds ratio is uninformative.
        """
        baseline_coef = F.min_by("coefficient", F.struct(-F.col("claim_rows"), "level"))
        baselines = self.levels.groupBy("feature").agg(baseline_coef.alias("baseline"))
        terms_df = self.to_table().filter(
            ~F.col("feature").isin(_INTERCEPT, "has_duplicate_flag")
        )
        odds_ratio = "exp(coefficient - coalesce(baseline, 0)) AS odds_ratio"
        return lookup_join(terms_df, baselines, "feature", ["baseline"]).selectExpr(
            "feature", "level", odds_ratio, "claim_rows"
        )


def fit(features: DataFrame, frequency_expr: str = "1") -> RiskModel:
    """Fit the model on claims of both classes. ``frequency_expr`` is SQL for a row's claim count.

    Claims with identical features and target are first aggregated into one weighted example. The
    optimizer scans its input every iteration, and feature values repeat more as the data grows.
    """
    spark = features.sparkSession
    examples = features.groupBy(*FEATURES, TARGET).agg(
        F.expr(f"sum({frequency_expr}) AS copies")
    )
    examples = checkpointed(examples)
    counts = examples.selectExpr("count(*)", "sum(copies)", f"sum(copies * {TARGET})")
    (num_examples, num_claims, num_positives), scaling_stats, levels = run_in_parallel(
        spark,
        [
            counts.first,
            partial(_compute_scaling_stats, examples),
            partial(category_levels, examples, "copies"),
        ],
    )

    class_size = F.when(F.col(TARGET) == 1, num_positives).otherwise(
        num_claims - num_positives
    )
    examples = examples.withColumn(
        "weight", F.col("copies") * (num_claims / 2) / class_size
    )
    train_df = levels.with_indexes(examples).select(
        TARGET,
        "weight",
        *(
            ((F.col(n) - center) / scale).alias(n)
            for n, (center, scale) in scaling_stats.items()
        ),
        *(
            _index_with_metadata(name, levels.counts[name])
            for name in CATEGORICAL_FEATURES
        ),
    )
    num_partitions = math.ceil(num_examples / _EXAMPLES_PER_TASK)
    lr_model = (
        _build_pipeline(num_claims).fit(train_df.coalesce(num_partitions)).stages[-1]
    )

    numeric_coefs, level_coefs = np.split(
        lr_model.coefficients.toArray(), [len(scaling_stats)]
    )
    terms = {
        n: Term(n, c, num_claims, *scaling_stats[n])
        for n, c in zip(scaling_stats, numeric_coefs.tolist())
    }
    terms[_INTERCEPT] = Term(_INTERCEPT, lr_model.intercept, num_claims)
    coef_table = pa.table(
        {"position": np.arange(len(level_coefs)) + 1, "coefficient": level_coefs}
    )
    level_effects = levels.table.join(
        spark.createDataFrame(coef_table), "position"
    ).drop("position")
    return _center_levels(RiskModel(terms, materialize(level_effects)), examples)


def _center_levels(model: RiskModel, examples: DataFrame) -> RiskModel:
    """Center each feature's level coefficients, moving their offset to the unpenalized intercept.

    This barely changes the loss, so on large datasets the optimizer stops before doing it, but it
    determines the scores of rare and unseen levels. One Newton step on the levels corrects this.
    """
    probability = F.col("probability")
    weight = F.col("weight") * LOSS_WEIGHT
    derivatives = {
        "slope": weight * (probability - F.col(TARGET)),
        "curvature": weight * probability * (1 - probability),
    }
    levels = materialize(
        model.with_probability(examples)
        .withColumns(derivatives)
        .unpivot(list(derivatives), list(CATEGORICAL_FEATURES), "feature", "level")
        .groupBy("feature", "level")
        .agg(*(F.sum(name).alias(name) for name in derivatives))
        .join(model.levels, ["feature", "level"])
        .withColumn("pull", F.expr("curvature * coefficient - slope"))
    )
    offset_expr = F.expr(
        "sum(pull / (curvature + 1)) / sum(curvature / (curvature + 1))"
    )
    offsets = dict(sorted(levels.groupBy("feature").agg(offset_expr).collect()))

    feature_offset = F.coalesce(
        *(F.when(F.col("feature") == n, offset) for n, offset in offsets.items())
    )
    centered_coef = (F.col("pull") - F.col("curvature") * feature_offset) / (
        F.col("curvature") + 1
    )
    intercept = model.terms[_INTERCEPT]
    intercept = replace(
        intercept, coefficient=intercept.coefficient + sum(offsets.values())
    )
    return RiskModel(
        {**model.terms, _INTERCEPT: intercept},
        levels.select(
            "feature", "level", centered_coef.alias("coefficient"), "claim_rows"
        ),
    )


def _compute_scaling_stats(examples: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each numeric feature's (mean, population stddev), or (value, 1) if it is constant."""

    def weighted_mean_sql(expr: str) -> str:
        return f"sum(double(copies) * {expr}) / sum(copies)"

    means = (
        f"if(min({n}) = max({n}), min({n}), {weighted_mean_sql(n)}) AS {n}"
        for n in NUMERIC_FEATURES
    )
    means = examples.selectExpr(*means).first().asDict()
    variances = (
        weighted_mean_sql(f"pow({name} - {mean!r}D, 2)") for name, mean in means.items()
    )
    variances = examples.selectExpr(*variances).first()
    return {
        n: (means[n], math.sqrt(variance) or 1.0)
        for n, variance in zip(means, variances)
    }


def _index_with_metadata(name: str, num_levels: int) -> Column:
    """Return a feature's index column with cardinality metadata, saving the encoder a data scan."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_levels}}
    return (
        F.col(f"{name}_index").cast("double").alias(f"{name}_index", metadata=metadata)
    )


def _build_pipeline(num_claims: int) -> Pipeline:
    index_columns = [f"{name}_index" for name in CATEGORICAL_FEATURES]
    indicator_columns = [f"{name}_indicators" for name in CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            OneHotEncoder(
                inputCols=index_columns, outputCols=indicator_columns, dropLast=False
            ),
            VectorAssembler(
                inputCols=[*NUMERIC_FEATURES, *indicator_columns], outputCol="features"
            ),
            LogisticRegression(
                labelCol=TARGET,
                weightCol="weight",
                # Spark divides the loss by the total weight, which equals the number of claims.
                regParam=1 / (LOSS_WEIGHT * num_claims),
                standardization=False,
                maxIter=MAX_ITERATIONS,
            ),
        ]
    )
