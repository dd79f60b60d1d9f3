"""Cluster near-duplicate documents using weighted MinHash over TF-IDF weighted word shingles.

1. Count each shingle's document frequency across the corpus.
2. Deduplicate documents with identical vectors. A document is pruned from the search only if too
   little of its weight occurs in other documents for any match to be possible.
3. Draw consistent weighted samples for the rest and hash each band to an LSH bucket. A bucket's
   leader is its lowest-novelty member, and buckets with the same leader form a candidate group
   (the `circle` column).
4. Verify members against their leader using exact weighted Jaccard similarity. This resolves a
   cluster of copies in time linear in its size.
5. If a group still contains several clusters, verify each member outside the largest cluster
   against all members, so that no match within a bucket is missed.

Verification runs in bounded-size tiles that emit only the edges that merge two clusters. Candidate
pairs are never materialized, and no group has to fit in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shelfcover.llm import ngrams
from shelfcover.llm.arrays import lengths_to_offsets, pack, unpack
from shelfcover.llm.corpus import DOCUMENT_KEY
from shelfcover.llm.ngrams import Block, PartitionLayout
from shelfcover.llm.tasks import map_groups, staging
from shelfcover.llm.weighted_minhash import draw_samples
from shelfcover.operators.components import component_roots
from shelfcover.operators.merge import null_safe_join
from shelfcover.sources.storage import ScratchSpace, materialize

# Weights are integer multiples of 1 / 256, so their sums are exact in any order.
WEIGHT_UNITS = 256

_VECTORS_SCHEMA = (
    "doc_id long, text_hash long, node long, digest binary, total long, novelty double, "
    "size long, keys binary, weights binary, buckets array<long>"
)


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: words per shingle.
        threshold: minimum weighted Jaccard similarity for two documents to match.
        bands, band_samples: number of LSH bands and samples per band. With the defaults, the false
            negative rate is 1 in 17,000 at the threshold and 1 in four million at 0.85.
        tile_shingles: approximate maximum number of shingles on each side of a verification tile.
        seed: random seed for MinHash sampling.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_samples: int = 6
    tile_shingles: int = 2**18
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (self.shingle_words, self.bands, self.band_samples, self.tile_shingles)
        if min(counts) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"not a usable matching: {self}")


def cluster_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the document key, `class_id`, `class_size` (in rows) and `kept` for each input row.

    A cluster is a connected component of the match graph. Its minimum `doc_id` (nulls first, ties
    broken by text hash) is the cluster id and identifies the one document kept. A text shorter than
    a shingle is a single shingle, and all texts without words, including nulls, form one cluster.
    Duplicate rows are each counted and get the same result.
    """
    with staging(docs.sparkSession) as scratch:
        vectors = _build_vectors(docs, config, scratch)
        doc_digests = vectors.select(*DOCUMENT_KEY, "digest")
        representatives = scratch.store(
            vectors.groupBy("digest").agg(F.min("node").alias("node"))
        )
        candidate_vectors = scratch.store(
            vectors.filter(col("size") > 0).join(representatives, "node", "left_semi")
        )
        roots = _find_duplicate_components(candidate_vectors, config, scratch)
        clusters = _assign_clusters(representatives, roots).select("digest", "class")
        members = scratch.store(
            null_safe_join(doc_digests, clusters, ["digest"]).drop("digest")
        )

        key = struct(*DOCUMENT_KEY)
        cluster_stats = members.groupBy("class").agg(
            F.min(key).alias("head"), count("*").alias("class_size")
        )
        return materialize(
            null_safe_join(members, cluster_stats, ["class"]).select(
                *DOCUMENT_KEY,
                col("head.doc_id").alias("class_id"),
                "class_size",
                (key == col("head")).alias("kept"),
            )
        )


def inverse_document_frequency(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Return 1 + log(N / df) / log(N) in weight units: 2 if unique, 1 if in every document.

    Duplicates raise the frequency of only the shingles they share. With an unbounded IDF, a
    cluster's members would look less similar as the cluster grew.
    """
    idf = 2 - np.log(frequencies) / np.log(max(documents, 2))
    return np.rint(idf * WEIGHT_UNITS).astype(np.int64)


def _build_vectors(
    docs: DataFrame, config: NearDedupConfig, scratch: ScratchSpace
) -> DataFrame:
    blocks = scratch.store(ngrams.build_word_blocks(docs))
    num_docs, num_words = ngrams.corpus_size(blocks)
    layout = PartitionLayout.for_words(docs.sparkSession, num_words)
    count_fn = partial(_count_document_frequencies, config.shingle_words)
    weight_fn = partial(_compute_shingle_weights, config, num_docs)
    counts = scratch.store(ngrams.join_counts(blocks, count_fn, layout))
    vectors = scratch.store(
        ngrams.map_blocks_with_counts(
            blocks, counts, layout, weight_fn, _VECTORS_SCHEMA
        )
    )
    scratch.release(blocks, counts)
    return vectors


def _extract_shingles(block: Block, words: int) -> tuple[np.ndarray, ...]:
    """Return distinct shingles and sorted (document index, shingle index, count) as arrays."""
    is_shingle_end = block.places >= np.minimum(block.lengths, words)[block.owners] - 1
    keys, key_indices = np.unique(
        block.ngrams(words)[is_shingle_end], return_inverse=True
    )
    pairs, term_freqs = np.unique(
        block.owners[is_shingle_end] << 32 | key_indices, return_counts=True
    )
    return keys, pairs >> 32, pairs & 2**32 - 1, term_freqs


def _count_document_frequencies(
    words: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    keys, _, key_indices, _ = _extract_shingles(block, words)
    return keys, np.bincount(key_indices)


def _compute_shingle_weights(
    config: NearDedupConfig, documents: int, block: Block, block_counts: pa.Table
) -> pa.RecordBatch:
    """Return a TF-IDF vector per document. `keys` and `weights` omit shingles unique to it."""
    unique_keys, doc_indices, key_indices, term_freqs = _extract_shingles(
        block, config.shingle_words
    )
    keys = unique_keys[key_indices]
    doc_freqs = ngrams.unpack_counts(block_counts)[key_indices]
    weights = term_freqs * inverse_document_frequency(doc_freqs, documents)

    def sum_by_document(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(doc_indices, values, len(block.lengths)).astype(np.int64)

    totals = sum_by_document(weights)
    shared_fraction = sum_by_document(weights * (doc_freqs > 1)) / np.maximum(totals, 1)
    candidate_mask = shared_fraction >= config.threshold
    shingle_mask = candidate_mask[doc_indices] & (doc_freqs > 1)
    sizes = sum_by_document(shingle_mask)

    def compute_lsh_buckets(span: slice) -> np.ndarray:
        num_samples = config.bands * config.band_samples
        samples = draw_samples(keys[span], weights[span], num_samples, config.seed)
        return samples.reshape(config.bands, -1).sum(axis=1).view(np.int64)

    spans = [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(sum_by_document(None)))
    ]
    buckets = [
        compute_lsh_buckets(span) if is_candidate else None
        for span, is_candidate in zip(spans, candidate_mask, strict=True)
    ]
    return pa.record_batch(
        {
            **{name: block.documents[name] for name in DOCUMENT_KEY},
            "node": block.number + np.arange(len(spans)),
            "digest": [
                xxh3_128_digest(keys[s].tobytes() + term_freqs[s].tobytes())
                for s in spans
            ],
            "total": totals,
            "novelty": 1 - shared_fraction,
            "size": sizes,
            "keys": pack(keys[shingle_mask], lengths_to_offsets(sizes)),
            "weights": pack(weights[shingle_mask], lengths_to_offsets(sizes)),
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
        }
    )


def _find_duplicate_components(
    vectors: DataFrame, config: NearDedupConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the `component_roots` of all matches within candidate groups."""
    bucket_members = vectors.select(
        "node", "novelty", "size", explode("buckets").alias("bucket")
    )
    leaders = (
        bucket_members.groupBy("bucket")
        .agg(
            F.min(struct("novelty", "node")).node.alias("circle"),
            count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    candidate_groups = scratch.store(
        null_safe_join(bucket_members, leaders, ["bucket"])
        .select("circle", "node", "size")
        .distinct()
    )
    first_pass_members = candidate_groups.withColumns(
        {"class": col("node"), "probes": col("node") == col("circle")}
    )
    roots = component_roots(_verify_candidates(first_pass_members, vectors, config))

    non_leaders = _assign_clusters(
        candidate_groups.filter(col("node") != col("circle")), roots
    )
    unresolved_groups = (
        non_leaders.groupBy("circle", "class")
        .agg(F.sum("size").alias("size"))
        .groupBy("circle")
        .agg(
            F.max(struct("size", "class"))["class"].alias("main"),
            count("*").alias("classes"),
        )
        .filter(col("classes") > 1)
    )
    outside_main_cluster = col("class") != col("main")
    second_pass_members = scratch.store(
        null_safe_join(non_leaders, unresolved_groups, ["circle"]).withColumn(
            "probes", outside_main_cluster
        )
    )
    new_edges = scratch.store(_verify_candidates(second_pass_members, vectors, config))
    return roots if new_edges.isEmpty() else component_roots(roots.union(new_edges))


def _assign_clusters(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "class", coalesce("root", "node")
    )


def _verify_candidates(
    members: DataFrame, vectors: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Compare each candidate group's probes with all its members and return edges between clusters.

    Each group is split into a grid of tiles. Every member is assigned to one column, and each probe
    also to one row. Probes are replicated to every column, so fewer probes allow narrower columns.
    """
    tile_limit = config.tile_shingles
    probe_size = F.sum(when(col("probes"), col("size")))
    column_size = least(greatest(probe_size, lit(tile_limit / 32)), lit(tile_limit))
    grids = members.groupBy("circle").agg(
        ceil(probe_size / tile_limit).alias("height"),
        ceil(F.sum("size") / column_size).alias("width"),
    )
    height, width = col("height"), col("width")
    row_start = pmod(xxhash64("node"), height) * width
    row_tiles = sequence(row_start, row_start + width - 1)
    column_tiles = sequence(pmod(xxhash64("node"), width), height * width - 1, width)
    tiles = when(col("probes"), array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    in_row = col("tile").between(row_start, row_start + width - 1)
    tiled_members = (
        null_safe_join(members, grids, ["circle"])
        .join(vectors.select("node", "total", "keys", "weights"), "node")
        .withColumn("tile", explode(tiles))
        .withColumn("probes", col("probes") & in_row)
        .select("circle", "tile", "class", "probes", "total", "keys", "weights")
    )
    find_edges = partial(_find_tile_edges, config.threshold)
    return map_groups(
        tiled_members, ["circle", "tile"], find_edges, "one long, other long"
    )


def _find_tile_edges(threshold: float, tile: pa.Table) -> pa.Table:
    keys, offsets = unpack(tile["keys"], np.uint64)
    weights = unpack(tile["weights"], np.int64)[0]
    totals = tile["total"].to_numpy()
    clusters = tile["class"].to_numpy().copy()
    unique_keys, key_indices = np.unique(keys, return_inverse=True)

    edges = []
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        in_other_cluster = clusters != clusters[probe]
        if not in_other_cluster.any():
            break
        span = slice(offsets[probe], offsets[probe + 1])
        probe_weights = np.zeros(len(unique_keys), np.int64)
        probe_weights[key_indices[span]] = weights[span]
        intersection = np.add.reduceat(
            np.minimum(probe_weights[key_indices], weights), offsets[:-1]
        )
        is_similar = intersection / (totals + totals[probe] - intersection) >= threshold
        matched_clusters = np.unique(clusters[in_other_cluster & is_similar])
        edges += [(clusters[probe], other) for other in matched_clusters]
        clusters[np.isin(clusters, matched_clusters)] = clusters[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})
