"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. Its output is
checkpointed as Parquet in the shared directory, so a failure reruns only that stage's tasks.
All stages except the last preserve their input columns.

Every stage processes texts of any length without truncation and returns no rows for empty input.
Extra columns pass through unchanged and do not affect the result, even if their names conflict
with columns that an operator adds.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.folders import HadoopDirectory
from caretally.llm import queries
from caretally.llm.mixing import apply_mix_plan
from caretally.llm.packing import pack
from caretally.llm.rows import columns_except, alias_columns
from caretally.llm.simhash import drop_near_duplicates
from caretally.llm.suffix_dedup import deduplicated_text, remove_duplicate_substrings
from caretally.scratch import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Keep all rows if no document is labelled.

    Only the text is scored, with null treated as empty, so duplicate rows get the same result. The
    threshold is inclusive. Rows with a null id are scored normally but excluded from training.
    """
    labels = queries.read_table(spark, sf_dir, "labels")
    scored = queries.with_quality_scores(
        _select_with_original_row(docs, "doc_id", "text"), labels
    )
    return scored.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select("own.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null ids sort last, and ties are broken by a hash of the text. Null, empty and blank texts
    count as duplicates of each other, so only one of them is kept.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings and update ``n_chars`` for the shortened texts.

    A match must span at least ``MIN_REPEAT_BYTES`` bytes or at least ``MIN_REPEAT_WORDS`` words.
    Documents left empty are dropped; those that were already null or empty pass through unchanged.
    Ids are ignored: duplicate rows match each other and are all dropped unless too short to match.
    """
    other_columns = columns_except(docs, ["text"])
    texts = docs.select(
        "doc_id", "text", F.struct(*alias_columns(other_columns)).alias("own")
    )
    has_removals = F.size("removed") > 0
    columns = {
        name: F.col("own")[name] if name in other_columns else F.col(name)
        for name in docs.columns
    }
    if "n_chars" in columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(has_removals, n_chars).otherwise(columns["n_chars"])
    return (
        remove_duplicate_substrings(
            texts, queries.MIN_REPEAT_BYTES, min_words=queries.MIN_REPEAT_WORDS
        )
        .withColumn("text", deduplicated_text())
        .filter(~has_removals | (F.col("text") != ""))
        .select(*alias_columns(columns))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row as often as the plan specifies.

    Null is treated as a separate source, and null or empty texts count as zero words. Duplicate
    rows all count and are sampled equally often. Ties are broken by id to keep runs deterministic.
    """
    plan = queries.build_default_mix_plan(
        _select_with_original_row(docs, "doc_id", "text", "source")
    )
    return apply_mix_plan(plan).select("own.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates; return each piece's ``ids`` and position.

    Null or empty texts yield only the EOS token, and null ids are preserved. Pieces of equal length
    are packed in input order. ``doc_id`` is the only input column retained.
    :func:`caretally.llm.packing.assemble_sequences` turns the result into one row per sequence.
    """
    packed = pack(queries.tokenize_with_checksums(docs), queries.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = corpus = queries.read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in STAGES:
            previous_docs, docs = docs, workspace.write(stage(spark, docs, sf_dir))
            if previous_docs is not corpus:
                workspace.release(previous_docs)
        return workspace.keep(docs)


def run_or_resume(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but save all stage outputs in ``output_dir`` and return them by stage name.

    A stage is complete once a marker file points to its output directory. An interrupted job
    resumes after the last completed stage and never reads partial output. Each ``output_dir`` is
    tied to one corpus directory, which must not change between attempts.
    """
    output = HadoopDirectory(spark, output_dir)
    results = {}
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker_path = f"_finished/{name}.json"
        if not output.exists(marker_path):
            attempt_dir = f"{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output.path(attempt_dir))
            output.publish_text(
                marker_path, json.dumps({"corpus": sf_dir, "folder": attempt_dir})
            )
        marker = json.loads(output.read_text(marker_path))
        if marker["corpus"] != sf_dir:
            raise ValueError(
                f"{output_dir} holds results for {marker['corpus']}, not {sf_dir}"
            )
        docs = results[name] = spark.read.parquet(output.path(marker["folder"]))
    return results


def _select_with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the original row, nested in ``own`` to avoid name collisions."""
    return docs.select(
        *columns, F.struct(*alias_columns(columns_except(docs, []))).alias("own")
    )
