"""An exact, deterministic, stratified train/test split that neither sorts nor shuffles the claims.

Each claim gets a seeded hash of its ``row_no`` (the ``ticket`` column). The lowest hashes in each
class form the test set. The cutoff is found by bucketing hashes by their leading bits and repeatedly
refining the bucket that contains it, so only fixed-size histograms are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.risk.features import TARGET

TEST_FRACTION = 0.25
SEED = 42

# Each pass resolves up to ten more bits of the 64-bit hash.
_BIT_SHIFTS = (54, 44, 34, 24, 14, 4, 0)


@dataclass
class _HoldoutCutoff:
    """Holds out all hashes below ``low``, plus the lowest ``wanted`` hashes in ``[low, high]``."""

    wanted: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    def narrow(self, histogram: dict[int, int], shift: int) -> None:
        for bucket, count in sorted(histogram.items()):
            if count > self.wanted:
                self.low, self.high = bucket << shift, ((bucket + 1) << shift) - 1
                return
            self.wanted -= count


class Split(NamedTuple):
    """The test set predicate and the total number of claims in each class."""

    is_test: Column
    class_sizes: dict[int, int]


def held_out(
    claims: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate that selects ``test_share`` of each target class, to the nearest row."""
    return stratify(claims, test_share, seed).is_test


def stratify(
    claims: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Split:
    """Compute the :func:`held_out` predicate along with the size of each class."""
    if not 0 < test_share < 0.5:
        raise ValueError(
            "test_share must lie between 0 and 0.5, so that every class is trained on"
        )
    hash_expr = f"xxhash64({seed}, row_no)"
    hashes_df = claims.selectExpr(f"{TARGET} AS class", f"{hash_expr} AS ticket")
    cutoffs: dict[int, _HoldoutCutoff] = {}
    class_sizes: dict[int, int] = {}
    for shift in _BIT_SHIFTS:
        for label, histogram in _compute_class_histograms(hashes_df, shift).items():
            if label not in cutoffs:
                class_sizes[label] = sum(histogram.values())
                cutoffs[label] = _HoldoutCutoff(round(class_sizes[label] * test_share))
            cutoffs[label].narrow(histogram, shift)
        unresolved_filters = [
            f"(class = {label} AND ticket BETWEEN {cutoff.low} AND {cutoff.high})"
            for label, cutoff in cutoffs.items()
            if cutoff.wanted
        ]
        if not unresolved_filters:
            break
        hashes_df = hashes_df.filter(" OR ".join(unresolved_filters))
    test_filters = (
        f"({TARGET} = {label} AND {hash_expr} < {cutoff.low})"
        for label, cutoff in cutoffs.items()
    )
    return Split(F.expr(" OR ".join(test_filters) or "false"), class_sizes)


def with_split(
    claims: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``). The claims must have the target column."""
    is_test = held_out(claims, test_share, seed)
    return claims.withColumn("split", F.when(is_test, "test").otherwise("train"))


def _compute_class_histograms(
    hashes_df: DataFrame, shift: int
) -> dict[int, dict[int, int]]:
    """Count each class's hashes, bucketed by their bits above ``shift``."""
    counts_df = hashes_df.groupBy("class", F.shiftright("ticket", shift)).count()
    histograms: dict[int, dict[int, int]] = {}
    for label, bucket, count in counts_df.collect():
        histograms.setdefault(label, {})[bucket] = count
    return histograms
