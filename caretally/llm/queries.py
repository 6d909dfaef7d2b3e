"""Queries that run each operator on a full corpus table with production settings.

The corpus directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet.
Results contain counts and checksums instead of texts and token ids, so they are small enough to
store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm.embedding_dedup import find_near_duplicate_vectors
from caretally.llm.examples import is_held_out, sample_training_examples
from caretally.llm.mixing import plan_mix, prose_ratio
from caretally.llm.packing import pack
from caretally.llm.quality_classifier import fit_quality_model, score_quality
from caretally.llm.quality_rules import clean_lines
from caretally.llm.rows import utf8_text
from caretally.llm.sharding import shard_for_key, write_shards
from caretally.llm.simhash import find_near_duplicates
from caretally.llm.suffix_dedup import remove_duplicate_substrings
from caretally.llm.tokens import tokenize_documents
from caretally.llm.toxicity import fit_toxicity_model, score_toxicity
from caretally.llm.url_filter import UrlRule, derive_weak_labels, filter_urls
from caretally.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
MIN_COSINE = 0.93
NUM_SHARDS = 16
MIN_REPEAT_BYTES = 400
# A repeated run of over 50 words counts as a passage even if shorter than ``MIN_REPEAT_BYTES``.
MIN_REPEAT_WORDS = 51
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
# Maximum number of labelled training documents for each classifier.
TOXICITY_EXAMPLES = 50_000
QUALITY_EXAMPLES = 20_000
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces, each with an ``ids_crc32`` checksum of its token ids.

    The tokenizer is loaded from ``tokenizer_dir``, or from the directory in ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(
        documents,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
        uncased_words=True,
    )
    return pieces.select(
        *pieces.drop("ids").columns, F.crc32("ids").alias("ids_crc32"), "ids"
    )


def build_default_mix_plan(documents: DataFrame) -> DataFrame:
    """Compute each document's ``copies`` for a corpus-sized mix that favours prose."""
    return plan_mix(
        documents, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS, quality=prose_ratio()
    )


def with_quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a classifier on the ``quality`` labels and add its ``score`` to each document."""
    examples = sample_training_examples(documents, labels, "quality", QUALITY_EXAMPLES)
    return score_quality(documents, fit_quality_model(examples))


def best_fit_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Bin-pack all documents into 4,096-token sequences, splitting only longer documents."""
    pieces = tokenize_with_checksums(read_table(spark, corpus_dir, "documents"))
    return pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words sampled from each document with round-robin source weights of 5, 2 and 1."""
    return build_default_mix_plan(
        read_table(spark, corpus_dir, "documents")
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group vectors within each label that have a cosine similarity of at least 0.93."""
    groups = find_near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings"), MIN_COSINE
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")


def document_shards(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 16 shards, and return each document's location and its shard if resharded to 17."""
    documents = read_table(spark, corpus_dir, "documents")
    return write_shards(
        documents, output_dir or new_scratch_path(spark), NUM_SHARDS
    ).rows.select(
        "doc_id",
        (F.length(utf8_text()).cast("bigint") + 1).alias("size"),
        F.crc32(utf8_text()).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", NUM_SHARDS + 1).alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return per-document statistics.

    ``n_passage_bytes`` and ``n_passages`` measure repeated passages of over 50 words, including
    those retained because they are below the byte threshold or differ in whitespace.
    """
    documents = read_table(spark, corpus_dir, "documents")
    return remove_duplicate_substrings(
        documents, MIN_REPEAT_BYTES, mark_words=MIN_REPEAT_WORDS
    ).selectExpr(
        "doc_id",
        f"length(kept_bytes) + {_span_bytes_sql('removed')} AS n_bytes",
        f"{_span_bytes_sql('removed')} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        f"{_span_bytes_sql('passages')} AS n_passage_bytes",
        "bigint(size(passages)) AS n_passages",
    )


def line_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line-level filtering."""
    return clean_lines(read_table(spark, corpus_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "size(removed_lines) AS n_removed_lines",
        "lost_share",
    )


def simhash_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints differ in three bits or fewer."""
    documents = read_table(spark, corpus_dir, "documents")
    return find_near_duplicates(
        documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a lexicon learned from the ``toxic`` labels."""
    documents = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels")
    model = fit_toxicity_model(
        sample_training_examples(documents, labels, "toxic", TOXICITY_EXAMPLES)
    )
    return _select_predictions(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a classifier trained on the ``quality`` labels."""
    documents = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels")
    return _select_predictions(
        with_quality_scores(documents, labels), QUALITY_THRESHOLD
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's spam or junk rate."""
    pages = read_table(spark, corpus_dir, "pages")
    return filter_urls(pages, derive_weak_labels(pages), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


ALL_QUERIES = (
    line_quality,
    quality_scores,
    toxicity_scores,
    url_verdicts,
    simhash_duplicates,
    repeated_passages,
    embedding_duplicates,
    source_mix,
    best_fit_packing,
    document_shards,
)


def _span_bytes_sql(spans_col: str) -> str:
    return f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
