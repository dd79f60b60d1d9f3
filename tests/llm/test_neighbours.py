"""Tests for multi-index hashing and nearest-neighbour search against brute force."""

import numpy as np
import pytest

from shelfcover.llm import queries
from shelfcover.llm.hamming import MultiIndex
from shelfcover.llm.neighbours import SearchConfig, VectorIndex
from shelfcover.sources.storage import create_literal_df
from tests.llm.support import assert_same_rows, read_sample_rows


def table(spark, rows):
    schema = "vec_id long, embedding array<double>, shard string, code int"
    return create_literal_df(spark, [(*row, "extra", None) for row in rows], schema)


def recall(result_df, vectors, stride):
    """Return recall@20, and assert that the scores match the exact inner products."""
    products = vectors[::stride] @ vectors.T
    products[np.arange(len(products)), np.arange(0, len(vectors), stride)] = -np.inf
    cutoffs = np.sort(products)[:, -20]
    rows = result_df.collect()
    assert len(rows) == 20 * len(products)
    expected_scores = [products[row.query_id // stride, row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(expected_scores, abs=1e-12)
    return np.mean(
        [row.score >= cutoffs[row.query_id // stride] - 1e-12 for row in rows]
    )


def test_probing_returns_exactly_the_codes_within_hamming_radius():
    codes = np.random.default_rng(0).integers(0, 64, (500, 4), np.uint16)
    index = MultiIndex(codes, 6)
    for code in codes[:5] ^ 5:
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        for radius in range(26):
            assert sorted(index.within(code, radius)) == list(
                np.flatnonzero(distances <= radius)
            )
        expected_nearest = np.flatnonzero(distances <= np.sort(distances)[29])
        assert sorted(index.nearest(code, 30)) == list(expected_nearest)


def test_recall_with_varying_norms_skew_and_multiple_shards(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 24)) + 0.5) * rng.lognormal(0, 0.4, (3000, 1))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(
        vectors_df, SearchConfig(shard_rows=1000, block_queries=60, substring_bits=8)
    )
    assert index.shards == 3 and index.candidates < 500
    assert (
        recall(index.search(vectors_df.filter("vec_id % 20 = 0")), vectors, 20) >= 0.95
    )


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (4, [-1.0, 0.0, 9.0]),
    ]
    vectors_df = table(
        spark, [*rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert_same_rows(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_reloaded_index_returns_same_neighbours(spark, root):
    vectors_df = table(
        spark, enumerate(np.random.default_rng(2).normal(size=(200, 8)).tolist())
    )
    index = VectorIndex.build(
        vectors_df, SearchConfig(neighbours=3, shard_rows=100, substring_bits=6)
    )
    index.save(root)
    loaded = VectorIndex.load(root)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    assert (loaded.shards, loaded.settings) == (2, index.settings)
    assert_same_rows(
        loaded.search(query_df), map(tuple, index.search(query_df).collect())
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        VectorIndex.build(table(spark, rows))
        .search(table(spark, [(0, [1.0, 2.0])]))
        .isEmpty()
    )


def test_recall_on_sample_vectors(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(
        read_sample_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert recall(queries.nearest_neighbours(spark, data_dir), vectors, 20) >= 0.93
