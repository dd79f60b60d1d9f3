"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest

from shelfcover.llm import queries
from shelfcover.llm.near_dedup import (
    WEIGHT_UNITS,
    NearDedupConfig,
    cluster_near_duplicates,
)
from shelfcover.llm.weighted_minhash import draw_samples
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    random_text,
    assert_same_rows,
    read_sample_rows,
    split_words,
)


def brute_force_classes(rows):
    """Return (doc ID, cluster ID, cluster size, kept) for each row. IDs must be distinct."""
    shingles = {}
    for doc_id, text in rows:
        words = split_words((text or "").lower())
        starts = range(max(len(words) - 4, 1))
        shingles[doc_id] = Counter(" ".join(words[n : n + 5]) for n in starts)
    doc_freqs = Counter(key for counts in shingles.values() for key in counts)
    idf = {
        key: round(WEIGHT_UNITS * (2 - log(n, len(rows))))
        for key, n in doc_freqs.items()
    }
    totals = {
        n: sum(tf * idf[key] for key, tf in counts.items())
        for n, counts in shingles.items()
    }
    shared = {
        n: {key for key in counts if doc_freqs[key] > 1}
        for n, counts in shingles.items()
    }

    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = sum(
            min(shingles[a][k], shingles[b][k]) * idf[k] for k in shared[a] & shared[b]
        )
        if overlap / (totals[a] + totals[b] - overlap) >= 0.8:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (n, min(members), len(members), n == min(members))
        for n, members in clusters.items()
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


@pytest.mark.parametrize("size", [3, 50, 3000])
def test_minhash_match_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 2**64, size, np.uint64)
    weights_a, weights_b = rng.integers(1, 5000, (2, size))
    matches = draw_samples(keys, weights_a, 1024) == draw_samples(
        keys[::-1], weights_b[::-1], 1024
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert matches.mean() == pytest.approx(similarity, abs=0.05)


@pytest.mark.parametrize("tile_shingles", [1500, 2**18])
def test_clusters_variants_edit_chains_and_borderline_pairs(spark, tile_shingles):
    base = random_text(1, 200)
    chain = [random_text(2, 150)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 1000 + step, 2))
    variants = [apply_random_edits(base, seed, 1 + seed % 6) for seed in range(60)]
    subvariants = [
        apply_random_edits(text, 2000 + n, 1) for n, text in enumerate(variants[::5])
    ]
    partial_overlaps = [
        f"{random_text(3, 60)} {random_text(seed, 60)}" for seed in range(10, 30)
    ]
    repetitive = [" ".join(["a b c d e"] * repeats) for repeats in (10, 11, 30)]
    texts = [
        *variants,
        *subvariants,
        *chain,
        *partial_overlaps,
        *repetitive,
        *[variants[5]] * 60,
    ]
    rows = list(enumerate([*texts, "Two words", "two  WORDS", "two others"]))

    result_df = cluster_near_duplicates(
        make_corpus(spark, rows), NearDedupConfig(tile_shingles=tile_shingles)
    )
    assert_same_rows(result_df.drop("text_hash"), brute_force_classes(rows))


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (9100, apply_random_edits(random_text(9004, 30_000), 0, 50)),
        (5, random_text(9009, 30)),
    ]
    result_df = cluster_near_duplicates(make_corpus(spark, rows)).drop("text_hash")
    singletons = [(n, n, 1, True) for n in (9005, 9007, 9007, -(2**63), 2**63 - 1)]
    blank_cluster = [(n, 9001, 3, n == 9001) for n in (9001, 9002, 9003)]
    long_text_cluster = [(9004, 9004, 2, True), (9100, 9004, 2, False)]
    null_id_cluster = [(None, None, 2, True), (5, None, 2, False)]
    assert_same_rows(
        result_df,
        [
            *singletons,
            *blank_cluster,
            *long_text_cluster,
            *null_id_cluster,
            *[(9006, 9006, 2, True)] * 2,
        ],
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), brute_force_classes(rows)
    )
