from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from caretally.llm.rows import rebatch_by_key
from caretally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_fingerprints,
    find_near_duplicates,
    compute_pivot_distances,
)
from tests.llm.corpus import (
    find_connected_components,
    documents,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, values


def reference_simhash(text: str) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [tokens[n : n + 3] for n in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one\tTWO",
        "a b c d",
        "É é\xa0x\x0by z\x1cz",
        "la " * 70_000 + "x y z",
    ],
    ids=range(7),
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_pivots_lower_bound_hamming_distance_and_prune_unrelated_pairs():
    left, right = np.random.default_rng(0).integers(
        0, 2**64, (2, 5000), dtype=np.uint64
    )
    lower_bound = np.abs(
        compute_pivot_distances(left) - compute_pivot_distances(right)
    ).max(axis=1)
    assert (lower_bound <= np.bitwise_count(left ^ right)).all() and (
        lower_bound > 3
    ).mean() > 0.999


@pytest.mark.parametrize(("max_distance", "cell_rows"), [(3, 1024), (3, 60), (6, 1024)])
def test_clusters_match_brute_force(spark, max_distance, cell_rows):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    for n in range(900):
        bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        flip_mask = sum(1 << bit for bit in bits)
        fingerprints.append(
            (fingerprints[0] if n % 3 == 0 else rng.choice(fingerprints)) ^ flip_mask
        )
    fingerprints = sorted(
        set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))

    roots = collect_as_dict(
        cluster_fingerprints(fingerprints_df, max_distance, cell_rows), "node", "root"
    )

    pairs = combinations(enumerate(fingerprints), 2)
    edges = [
        (m, n)
        for (m, a), (n, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    components = enumerate(find_connected_components(len(fingerprints), edges))
    assert roots == {
        fingerprints[n]: fingerprints[min(component)]
        for n, component in components
        if min(component) != n
    }


def test_dedup_handles_exact_duplicates_near_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    long_text = generate_prose(rng, 4000)
    duplicate_text = generate_prose(rng, 300)
    unique_text = generate_prose(rng, 300)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (9, long_text.replace(" ", "\t")),
        (None, long_text),
    ]
    rows += [
        (4, duplicate_text),
        (4, duplicate_text),
        (None, unique_text),
        (8, None),
        (7, ""),
        (7, " "),
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows), "fingerprint", "kept")

    result_df = find_near_duplicates(corpus_df)
    assert values(result_df, "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 3, False),
        (3, 3, True),
        *[(4, 4, True)] * 2,
        (5, 3, False),
        (7, 7, False),
        (7, 7, True),
        (8, 7, False),
        (9, 3, False),
    ]
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns and values(
        deduplicated_df, "doc_id"
    ) == [None, 3, 4, 7]
    assert preserves_conflicting_columns(result_df.collect())


def test_rebatch_by_key_merges_groups_spanning_batches():
    batches = [pa.record_batch({"k": keys}) for keys in ([1, 2], [2, 2], [2, 3], [4])]
    assert [t["k"].to_pylist() for t in rebatch_by_key(batches, "k")] == [
        [1],
        [2, 2, 2, 2, 3],
        [4],
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
