"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013):
each feature has its own learning rate, and the L1 term keeps the weights sparse. The examples are
hash-partitioned into shards that train in parallel, and their states are averaged after each round.
Scoring is one sparse dot product per text, with no shuffle.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from caretally.llm.rows import apply_arrow_udf, text_or_empty
from caretally.scratch import Workspace

# Runs of punctuation count as tokens because they are a strong quality signal.
_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The first features are not hashed: the intercept, the fraction of highest-order n-grams that
# duplicate an earlier one, and a one-hot encoding of the token count in power-of-two buckets.
_INTERCEPT = 0
_REPEATS = 1
_LENGTHS = 2
_FIRST_HASHED = 40


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of up to ``max_ngram`` words, hashed to ``2 ** hash_bits`` features."""

    max_ngram: int = 2
    hash_bits: int = 18

    @property
    def count(self) -> int:
        """The length of a weight vector."""
        return _FIRST_HASHED + (1 << self.hash_bits)

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Encode a text as distinct feature indices and their values.

        N-gram values are the square roots of their relative frequencies.
        """
        tokens = map(str.encode, _TOKEN_PATTERN.findall(text))
        token_hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64)
        ngrams = [token_hashes]
        for length in range(1, self.max_ngram):
            ngrams.append(ngrams[-1][:-1] * _HASH_MULTIPLIER + token_hashes[length:])
        buckets = np.concatenate(ngrams) >> np.uint64(64 - self.hash_bits)
        indices, counts = np.unique(buckets.astype(np.int32), return_counts=True)
        longest_ngrams = np.sort(ngrams[-1])
        repeat_ratio = np.count_nonzero(
            longest_ngrams[1:] == longest_ngrams[:-1]
        ) / max(len(longest_ngrams), 1)
        fixed_indices = [
            _INTERCEPT,
            _REPEATS,
            _LENGTHS + len(token_hashes).bit_length(),
        ]
        return (
            np.concatenate([fixed_indices, indices + _FIRST_HASHED]),
            np.concatenate(
                [[1.0, repeat_ratio, 0.5], np.sqrt(counts / max(len(buckets), 1))]
            ),
        )


@dataclass(frozen=True)
class FtrlConfig:
    """Learning-rate and regularisation settings for follow-the-regularised-leader (FTRL)."""

    alpha: float = 2.0
    beta: float = 0.3
    l1: float = 0.02
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from adjusted gradient sums ``z`` and sums of squared gradients ``n``."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the ``z`` and ``n`` rows of ``state`` in place with one example."""
        z, n = state[:, indices]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        z = z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        state[:, indices] = z, new_n


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A logistic regression model with one weight per feature."""

    features: HashedNgramFeatures
    weights: np.ndarray

    def score(self, text: str) -> float:
        """Return the predicted probability that a text has label 1."""
        indices, values = self.features.of(text)
        return _sigmoid(self.weights[indices] @ values)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 based only on the text. Null text is treated as empty."""
    return documents.withColumn(
        "score", apply_arrow_udf(model.score, text_or_empty(), "double")
    )


def fit_quality_model(
    examples: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    ftrl: FtrlConfig = FtrlConfig(),
    *,
    rounds: int = 2,
    passes: int = 3,
    shard_examples: int = 2000,
) -> QualityModel:
    """Train on the bounded output of :func:`~caretally.llm.examples.sample_training_examples`.

    In each of the ``rounds``, every shard iterates over its examples ``passes`` times. Shard
    assignment and example order come from id hashes, so the model does not depend on the cluster.
    With no examples, all weights are 0 and every text scores 0.5.
    """
    state = np.zeros((2, features.count))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending"), ("doc_id", "ascending")])
        encoded = [features.of(text.as_py()) for text in shard["text"]]
        local_state = state.copy()
        for _ in range(passes):
            for example, label in zip(encoded, shard["label"].to_pylist()):
                ftrl.learn(local_state, *example, label)
        changed_indices = np.flatnonzero((local_state != state).any(axis=0))
        return pa.table(
            [changed_indices, *(local_state - state)[:, changed_indices]],
            ["feature", "z", "n"],
        )

    with Workspace(examples.sparkSession) as workspace:
        examples = workspace.write(examples.select("doc_id", "label", "text"))
        num_shards = math.ceil(examples.count() / shard_examples)
        for round_index in range(rounds if num_shards else 0):
            deltas = (
                examples.withColumn("turn", F.xxhash64("doc_id", F.lit(round_index)))
                .withColumn("shard", F.pmod("turn", F.lit(num_shards)))
                .groupBy("shard")
                .applyInArrow(train_shard, "feature bigint, z double, n double")
            )
            # Decimal sums are order-independent. The result has at most one row per feature.
            sums = [
                F.sum(F.col(name).cast("decimal(28,12)")).cast("double")
                for name in "zn"
            ]
            indices, z, n = deltas.groupBy("feature").agg(*sums).toArrow().columns
            state[:, indices.to_numpy()] += (
                np.stack([z.to_numpy(), n.to_numpy()]) / num_shards
            )
    return QualityModel(features, ftrl.weights(*state))


def _sigmoid(margin: float) -> float:
    return 0.5 * (1 + math.tanh(margin / 2))
