from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from caretally.llm.embedding_dedup import (
    cosine_upper_bounds,
    find_near_duplicate_vectors,
    quantise,
)
from tests.llm.corpus import (
    find_connected_components,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import values

SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.mark.parametrize("dimensions", [1, 3, 64, 1100])
def test_cosine_upper_bounds_are_valid_and_tight(dimensions):
    vectors = np.random.default_rng(0).standard_t(3, (200, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    indices = np.arange(200)
    margin = (
        cosine_upper_bounds(quantise(vectors), indices, indices)
        - unit_vectors @ unit_vectors.T
    )
    assert 0 < margin.min() and margin.mean() < 0.06


@pytest.mark.parametrize("tile_rows", [25, 4096])
def test_degrees_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 16))
    vectors = centroids[rng.integers(12, size=300)] + rng.normal(size=(300, 16)) * 0.3
    vectors[200:] = vectors[7]
    labels = rng.integers(2, size=300).tolist()
    embeddings = spark.createDataFrame(
        list(zip(range(300), vectors.tolist(), labels)), SCHEMA
    )

    result_df = find_near_duplicate_vectors(embeddings, 0.93, tile_rows=tile_rows)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = combinations(range(300), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if labels[a] == labels[b] and unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    degrees = np.bincount(np.ravel(edges), minlength=300)
    components = find_connected_components(300, edges)
    expected = [
        (n, degrees[n], min(components[n]), n == min(components[n])) for n in range(300)
    ]
    assert values(result_df, "vec_id", "n_links", "component_id", "kept") == expected


def test_handles_edge_case_rows_and_near_threshold_similarity(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0], 0)]
    rows += [(1, [1e300, 0.0], 0), (2, make_unit_vector(0.93 + 1e-12), 0)]
    rows += [(3, [1e-300, 0.0], 1), (4, make_unit_vector(0.93 - 1e-12), 1)]
    rows += [(5, [0.0, 1.0], 2), (5, [0.0, 1.0], 2), (None, [-0.0, 1.0], 2)]
    embeddings = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "kept", "node", "n_links"
    )

    result_df = find_near_duplicate_vectors(embeddings, 0.93).cache()

    assert values(
        result_df.filter("n_links > 0"), "vec_id", "n_links", "component_id", "kept"
    ) == [
        (None, 2, 5, False),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (5, 2, 5, True),
        (5, 2, 5, True),
    ]
    assert (
        result_df.filter("n_links = 0 AND kept AND component_id = vec_id").count()
        == len(rows) - 5
    )
    assert preserves_conflicting_columns(result_df.collect())


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        spark.createDataFrame([], SCHEMA), 0.93
    ).isEmpty()
