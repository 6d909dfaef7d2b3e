"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a word budget, which is filled with complete epochs first. The remainder is sampled
following Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): each document
gets an exponential sampling key, divided by its quality weight, and documents are selected in key
order until their cumulative word count reaches the remaining budget. No Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.llm.rows import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    join_results,
    document_key,
    alias_columns,
    text_or_empty,
)
from caretally.operators.ranking import with_global_rank
from caretally.scratch import Workspace, materialize

MIN_QUALITY = 1e-6


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` is either a mapping from ``source`` to weight (0 for unlisted sources) or a list
    assigned round-robin to the sources in code point order, nulls last. The total budget is
    ``budget_share`` of all words, split between sources by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources.

    Adds ``size`` (word count), ``source_size``, ``target`` (the source's word budget) and
    ``copies``. The words selected from a source are within half a document of its target. A higher
    ``quality`` makes a document more likely to be sampled; null, NaN and values below
    ``MIN_QUALITY`` are treated as ``MIN_QUALITY``. A null source is treated like any other. A text
    without words uses no budget and is selected by the same rule. Duplicate rows all count and get
    the same ``copies``. Ties are broken by id, so the result depends only on the rows and ``seed``.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs <= 0
    ):
        raise ValueError(
            "weights and budget_share must not be negative, nor max_epochs zero"
        )
    # Non-null grouping key that sorts by source, nulls last.
    stratum = F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    )
    join_key = document_key(stratum)
    quality = F.lit(1.0) if quality is None else quality.cast("double")
    document_stats = documents.select(
        *alias_columns(join_key),
        stratum.alias("stratum"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(MIN_QUALITY)).alias("quality"),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOCUMENT_KEY), 12) + 0.5
    ) / 2.0**52
    with Workspace(documents.sparkSession) as workspace:
        draws = workspace.write(
            document_stats.groupBy(*DOCUMENT_KEY, "stratum", "size").agg(
                F.sum("size").alias("words"),
                (-F.log(uniform) / F.max("quality")).alias("draw"),
            )
        )
        sources = draws.groupBy("stratum").agg(F.sum("words").alias("source_size"))
        sources = workspace.write(_with_weights(sources, weights))
        targets = _with_targets(sources, budget_share, max_epochs)
        partitioned_df = workspace.write(
            draws.repartitionByRange("stratum", "draw", *DOCUMENT_KEY).withColumn(
                "range", F.spark_partition_id()
            )
        )
        return join_results(
            documents, join_key, materialize(_select_documents(partitioned_df, targets))
        )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Repeat each row of a mix plan ``copies`` times, adding a zero-based ``epoch``."""
    epochs = F.sequence(F.lit(0), F.col("copies") - 1)
    return plan.filter("copies > 0").withColumn("epoch", F.explode(epochs))


def prose_ratio() -> Column:
    """Return a cheap quality weight: the fraction of whitespace and lowercase letters in a text."""
    text = text_or_empty()
    non_prose_chars = F.length(F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}]+", ""))
    return 1 - F.try_divide(non_prose_chars, F.length(text))


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        strata = F.lit(["1" if source is None else f"0{source}" for source in weights])
        weight_map = F.map_from_arrays(
            strata, F.lit([float(value) for value in weights.values()])
        )
        weight = F.coalesce(F.try_element_at(weight_map, "stratum"), F.lit(0.0))
    else:
        sources = with_global_rank(sources, ["stratum"])
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit([float(value) for value in weights]), weight_index)
    return sources.select("stratum", "source_size", weight.alias("weight"))


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by raising the words per unit of weight until no more sources hit their cap.

    Each iteration collects a single row of totals, so this scales to any number of sources.
    """
    cap = F.col("source_size") * float(max_epochs)
    rate, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= F.col("weight") * rate
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, F.col("weight") * rate))
        rate = (budget_share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _select_documents(partitioned_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute ``copies`` from the cumulative word count in sampling key order.

    The sum is computed per range partition to spread a large source over many tasks.
    """
    stratum_window = Window.partitionBy("stratum").orderBy("range")
    partition_offsets = (
        partitioned_df.groupBy("stratum", "range")
        .agg(F.sum("words").alias("in_range"))
        .withColumn("start", F.sum("in_range").over(stratum_window) - F.col("in_range"))
        .join(targets, "stratum")
    )
    partition_window = Window.partitionBy("stratum", "range").orderBy(
        "draw", *DOCUMENT_KEY
    )
    midpoint = (
        F.col("start") + F.sum("words").over(partition_window) - F.col("words") / 2
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    is_sampled = midpoint < F.col("target") - full_epochs * F.col("source_size")
    copies = (full_epochs + is_sampled.cast("int")).cast("int")
    return partitioned_df.join(partition_offsets, ["stratum", "range"]).select(
        *DOCUMENT_KEY, "size", "source_size", "target", copies.alias("copies")
    )
