from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from tests.llm.texts import sample_rows, with_clashing_columns
from tests.support import (
    force_large_input_plans,
    row_multiset,
    data_folder,
    find_connected_groups,
    settings,
)
from vetferry.llm.cap_filters import CapFilters
from vetferry.llm.embedding_dedup import find_near_duplicate_vectors
from vetferry.llm.jobs import similar_embeddings

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random vector with exactly the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(ids, vectors):
    adjacency = (
        l2_normalize(np.array(vectors, float))
        @ l2_normalize(np.array(vectors, float)).T
        >= 0.9
    )
    group_ids = {
        i: group[0]
        for group in find_connected_groups(
            (ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency))
        )
        for i in group
    }
    return row_multiset(
        (i, int(degree) - 1, group_ids[i], group_ids[i] == i)
        for i, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_list_decoding_returns_exactly_the_directions_above_cap_height():
    filters = CapFilters(24, rows=100, threshold=0.9, recall=0.9)
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(200, 24))).astype(
        np.float32
    )
    directions = np.array(
        [np.concatenate(parts) for parts in product(*filters.codebooks)]
    )
    expected = np.argwhere(vectors @ directions.T >= filters.height)
    assert len(expected) > 200 and sorted(zip(*filters.decode(vectors))) == list(
        map(tuple, expected)
    )


@pytest.mark.parametrize(
    "dimension, rows", [(12, 10**6), (66, 1000), (66, 10**7), (384, 10**5)]
)
def test_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(
    dimension, rows
):
    rng = np.random.default_rng(1)
    filters = CapFilters(dimension, rows, threshold=0.9, recall=0.99)
    sparse = l2_normalize(rng.normal(size=(500, dimension)) ** 9)

    def collision_rate(queries: np.ndarray) -> float:
        return (
            len(
                {
                    row
                    for row, _ in set(zip(*filters.passed(sparse)))
                    & set(zip(*filters.passed(queries)))
                }
            )
            / 500
        )

    assert (
        collision_rate(random_vectors_at_cosine(rng, sparse, 0.9)) >= 0.97
        and collision_rate(random_vectors_at_cosine(rng, sparse, 0.0)) <= 0.02
    )


def test_sample_table_matches_brute_force(spark):
    expected = brute_force_groups(
        *zip(*sample_rows("embeddings", "vec_id", "embedding"))
    )
    assert row_multiset(similar_embeddings(spark, data_folder("sf0.001"))) == expected


@pytest.mark.parametrize("chunk", [512, 16])
def test_duplicates_cliques_sparse_clusters_and_chains_match_brute_force(
    spark, frame, chunk
):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(150, 32)))
    chain = [l2_normalize(rng.normal(size=32))]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.92))
    clusters = [
        random_vectors_at_cosine(rng, np.tile(base_vectors[centre], (count, 1)), cosine)
        for centre, count, cosine in [(0, 120, 0.995), (0, 15, 0.91), (1, 60, 0.945)]
    ]
    pairs = [
        random_vectors_at_cosine(rng, base_vectors[10:50], 0.9001),
        random_vectors_at_cosine(rng, base_vectors[50:90], 0.8999),
    ]
    vectors = np.concatenate(
        [
            base_vectors,
            chain,
            *clusters,
            *pairs,
            base_vectors[[1] * 40],
            base_vectors[2:5] * 7.5,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()

    with force_large_input_plans(spark, 50), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}
    ):
        embeddings = frame(list(zip(ids, vectors.tolist())), EMBEDDINGS_SCHEMA)
        assert row_multiset(
            find_near_duplicate_vectors(embeddings, recall=0.99999, chunk=chunk)
        ) == brute_force_groups(ids, vectors)


def test_invalid_vectors_and_mismatched_dimensions_have_no_neighbours(frame):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (21, [1e300, 1e299]),
        (None, [1e-320, 0.0]),
    ]
    embeddings = frame(
        [*rows, (22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0])], EMBEDDINGS_SCHEMA
    )
    result_df = find_near_duplicate_vectors(
        with_clashing_columns(embeddings, "vector", "node", "kept", "copy")
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23)]
    assert row_multiset(result_df) == row_multiset(
        [
            *singletons,
            (20, 3, 20, True),
            (21, 3, 20, False),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
    )


def test_empty_input_returns_empty_result(frame):
    assert find_near_duplicate_vectors(frame([], EMBEDDINGS_SCHEMA)).isEmpty()
