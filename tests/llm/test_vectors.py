"""Test embedding deduplication and nearest-neighbour search against brute-force results."""

import math
from itertools import product

import numpy as np
import pytest

from barloom.llm.neighbours import Quantized, find_nearest_neighbours
from barloom.llm.queries import embedding_dedup, nearest_embeddings
from barloom.llm.queries_sql import EMBEDDING_DEDUP_SQL, NEAREST_EMBEDDINGS_SQL
from barloom.llm.spherical_caps import CapFilters, find_near_duplicate_vectors
from tests.llm.support import VECTORS_SCHEMA, smallest_reachable, table
from tests.support import assert_rows_equal


def make_invalid_vectors(length):
    ones = [1.0] * (length - 1)
    invalid_vectors = [
        None,
        [],
        [0.0] * length,
        [None, *ones],
        [math.nan, *ones],
        [-math.inf, *ones],
    ]
    return list(enumerate(invalid_vectors * 2, 10_000))


def make_oversized_duplicates(length):
    return [(vec_id, [1.0] * (length + 1)) for vec_id in (18_000, 18_001)]


def make_clustered_vectors(length, seed):
    """Generate random vectors, loose and tight clusters, a random walk, exact duplicates and scaled copies."""
    rng = np.random.default_rng(seed)
    loose_centroid, tight_centroid = rng.normal(size=(2, length))
    parts = [
        rng.normal(size=(150, length)),
        loose_centroid + 0.33 * rng.normal(size=(120, length)),
    ]
    parts += [
        rng.normal(size=length) + np.cumsum(0.1 * rng.normal(size=(60, length)), axis=0)
    ]
    parts += [
        tight_centroid + 1e-4 * rng.normal(size=(120, length)),
        [tight_centroid] * 40,
        [loose_centroid * 1e-20, loose_centroid * 1e20],
    ]
    return rng.permutation(np.vstack(parts)).astype(np.float32).astype(float)


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_list_decoding_finds_all_matching_filters():
    filters = CapFilters(length=20, size=12, height=0.3, codes=1, seed=1)
    vectors = units(np.random.default_rng(1).normal(size=(50, 20)))
    rotation, directions = filters.code(0)
    codewords = np.array(
        [
            np.concatenate(parts)
            for parts in product(*(subspace.T for subspace in directions))
        ]
    )
    assert np.linalg.norm(codewords, axis=1) == pytest.approx(1, abs=1e-6)
    expected = np.nonzero(vectors @ rotation @ codewords.T >= filters.height)
    assert len(expected[0]) > 100
    assert sorted(zip(*filters.passed(vectors, filters.code(0)))) == sorted(
        zip(*expected)
    )


def test_filter_count_scales_with_table_size():
    small, large = (
        CapFilters.design(64, num_vectors, 0.9, 1e-3) for num_vectors in (10**3, 10**9)
    )
    assert (
        large.size**3 > 10**9
        and large.height > small.height
        and large.codes < 10 * small.codes
    )


@pytest.mark.parametrize("length", [2, 32])
def test_link_counts_and_connected_components_match_brute_force(spark, length):
    vectors = make_clustered_vectors(length, 2)
    adjacency = (units(vectors) @ units(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = smallest_reachable(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id, _ in make_invalid_vectors(length)
    ]
    expected += [(18_000, 1, 18_000, True), (18_001, 1, 18_000, False)]
    rows = list(enumerate(vectors.tolist()))
    rows += [
        *make_invalid_vectors(length),
        *make_oversized_duplicates(length),
        rows[0],
        (None, rows[0][1]),
    ]
    assert (
        sorted(
            map(
                tuple,
                find_near_duplicate_vectors(
                    table(spark, rows, VECTORS_SCHEMA), block_rows=32
                ).collect(),
            )
        )
        == expected
    )


def test_links_near_duplicates_within_each_vector_length(spark):
    rows = [
        (10 * length + step, [1.0] * length + [1 + step / 100])
        for length in (3, 4, 70)
        for step in range(3)
    ]
    expected = [(vec_id, 2, vec_id // 10 * 10, vec_id % 10 == 0) for vec_id, _ in rows]
    assert (
        sorted(
            map(
                tuple,
                find_near_duplicate_vectors(
                    table(spark, rows, VECTORS_SCHEMA)
                ).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("length", [1, 64, 2000])
def test_quantized_score_bounds_are_valid_and_tight(length):
    rng = np.random.default_rng(3)
    queries, candidates = rng.standard_t(
        2, size=(2, 80, length)
    ) * 10.0 ** rng.integers(-9, 9, size=(2, 80, 1))
    lower, upper = Quantized.of(np.arange(80), queries).score_bounds(
        Quantized.of(np.arange(80), candidates)
    )
    exact_scores = units(queries) @ candidates.T
    assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
    assert np.median((upper - lower) / np.linalg.norm(candidates, axis=1)) < 0.25


@pytest.mark.parametrize("k", [7, 1000])
def test_nearest_neighbours_match_brute_force(spark, k):
    vectors = make_clustered_vectors(16, 4)
    expected = []
    for query_id in range(0, len(vectors), 9):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    expected.append((18_000, 1, 18_001, 17.0))
    rows = list(enumerate(vectors.tolist()))
    rows = table(
        spark,
        [
            *rows,
            *rows[:20],
            *make_invalid_vectors(16),
            *make_oversized_duplicates(16),
            (None, rows[0][1]),
        ],
        VECTORS_SCHEMA,
    )
    neighbours_df = find_nearest_neighbours(
        rows.filter("vec_id % 9 = 0"), rows, k, block_rows=20, shard_rows=150
    )
    assert sorted(map(tuple, neighbours_df.collect())) == expected


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])]])
def test_tables_without_pairs(spark, rows):
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    assert [
        tuple(row) for row in find_near_duplicate_vectors(vectors_df).collect()
    ] == [(1, 0, 1, True)] * len(rows)
    assert find_nearest_neighbours(vectors_df, vectors_df).count() == 0


def test_queries_match_reference_sql_on_sample_corpus(spark, corpus):
    assert_rows_equal(
        embedding_dedup(spark, corpus.path), corpus.sql(EMBEDDING_DEDUP_SQL), ["vec_id"]
    )
    assert_rows_equal(
        nearest_embeddings(spark, corpus.path),
        corpus.sql(NEAREST_EMBEDDINGS_SQL),
        ["query_id", "rank"],
        1e-14,
    )
