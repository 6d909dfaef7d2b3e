"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ß".split()

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "_id",
    "_content",
    "_own_0",
    "_sought__id",
    "own",
    "range",
    "item",
    "a.b",
    "c`d",
)


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, word_count: int) -> str:
    """Generate about ``word_count`` words of prose, with three sentences per line."""
    sentences = [
        " ".join(words(rng, 10)).capitalize() + "." for _ in range(-(-word_count // 10))
    ]
    return "\n".join(
        " ".join(sentences[n : n + 3]) for n in range(0, len(sentences), 3)
    )


def documents(spark, rows: Iterable[tuple], extra_schema: str = "") -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and any extra columns in up to three partitions."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return spark.createDataFrame(list(rows), schema).coalesce(3).cache()


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns that collide with an operator's internal columns and ``output_columns``."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMNS, *output_columns)
        ),
    )


def preserves_conflicting_columns(rows: list) -> bool:
    """Return whether ``CONFLICTING_COLUMNS`` keep the values from :func:`with_conflicting_columns`."""
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def find_connected_components(
    node_count: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return each node's connected component, indexed by node."""
    components = [{node} for node in range(node_count)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components
