"""Sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm.rows import text_or_empty

FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation holdout. False for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % FOLDS == 0, F.lit(False))


def sample_training_examples(
    documents_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_examples`` non-holdout documents.

    Selects the ids with the smallest hashes, so the sample is deterministic. The bounded sample is
    broadcast to avoid shuffling the corpus. Null ids and labels other than 0 and 1 are ignored.
    Conflicting labels for an id resolve to 1, and conflicting texts to the one that sorts first.
    """
    sampled_labels_df = (
        labels_df.filter(
            F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1) & ~is_held_out()
        )
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        documents_df.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
