"""Remove repeated passages using a partitioned suffix array and longest previous factors (LPF).

A window is a suffix truncated to the minimum repeat length. Sorting every suffix in the corpus
globally is infeasible, but only suffixes with equal windows need to be co-located:

1. Each window has an anchor: its half-length substring with the smallest prefix hash (a minimizer).
   Equal windows have equal anchors. Consecutive windows that share an anchor form a segment.
2. Segments with a unique anchor cannot repeat and are filtered out. The rest are deduplicated to
   their first occurrence, so a passage costs the same regardless of how many documents contain it.
3. The suffixes of the remaining segments are partitioned by anchor and sorted. A window duplicates
   an earlier one if its LPF reaches the minimum length. Computing the LPF with positions reversed
   shows whether it has a later duplicate.

Skewed anchors with many distinct segments, such as a common line in many different contexts, are
lengthened until no skew remains. In the worst case, the anchor grows to the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    stack,
    struct,
    substring,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shelfcover.llm.arrays import positions_within_runs, unpack
from shelfcover.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from shelfcover.llm.suffixes import longest_previous_factors, sort_suffixes
from shelfcover.llm.tasks import Batches, map_batches, map_groups, staging, text_slices
from shelfcover.operators.merge import null_safe_join, union_all
from shelfcover.session import get_shuffle_partitions
from shelfcover.sources.storage import ScratchSpace, materialize

_SLICE_BYTES = 2 * 2**20
_WINDOWS_PER_CHUNK = 2**17
_SEGMENT_BATCH_SIZE = 2**14

# Approximate number of suffixes per partition and per in-memory sort.
_SUFFIXES_PER_PARTITION = 2**19
_SUFFIXES_PER_SORT = 2**14

# A range is a run of `windows` consecutive windows in a document, beginning at byte `start`.
_RANGE_COLUMNS = (*DOCUMENT_KEY, "start", "windows")
_RANGES_SCHEMA = "doc_id long, text_hash long, start long, windows long"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    Attributes:
        length: minimum length of a repeated substring, in bytes.
        keep_first: whether to keep a substring's first occurrence, ordered by `doc_id` and offset.
        max_variants: maximum number of distinct segments per anchor sorted by a single task.
            Affects the execution plan, not the result.
        whole_characters: whether to keep partially covered characters, so that the remaining
            UTF-8 bytes can be cast back to a string.
    """

    length: int = 400
    keep_first: bool = True
    max_variants: int = 256
    whole_characters: bool = False

    def __post_init__(self) -> None:
        if self.length < 2:
            raise ValueError("a repeat has two bytes at least")


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` (`start`, `end`) and `kept` bytes.

    A byte is removed if a window covering it also occurs at another position (an earlier one, with
    `keep_first`). Occurrences are detected on the original input. They may overlap or fall within
    the same document, but never cross document boundaries. Spans are maximal and use UTF-8 byte
    offsets, so they can split a character unless `whole_characters` is set.

    Nothing is removed from null, empty or short texts. Rows with the same id and text count as one
    document and get the same result. Null ids sort first, and the text hash breaks ties on id.
    """
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    with staging(docs.sparkSession) as scratch:
        schema = f"{_RANGES_SCHEMA}, lead long, anchor long, digest binary"
        segments = scratch.store(
            map_batches(texts, partial(_segment_batches, config.length), schema)
        )
        repeated_anchors = (
            segments.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
        )
        candidates = scratch.store(
            null_safe_join(segments, repeated_anchors, ["anchor"], "left_semi")
        )
        scratch.release(segments)

        deduplicated = _deduplicate_segments(
            candidates.withColumn("copied", lit(False)), "digest"
        ).drop("digest")
        variants = scratch.store(
            _with_segment_bytes(deduplicated, texts, config.length)
        )
        unique_ranges = _find_unique_ranges(variants, config, scratch)
        repeated_runs = materialize(_find_repeated_runs(candidates, unique_ranges))

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    texts_with_runs = null_safe_join(texts, repeated_runs, DOCUMENT_KEY, "left")
    return map_batches(texts_with_runs, partial(_remove, config), schema)


def find_anchor_offsets(content: bytes, length: int) -> np.ndarray:
    """Return the anchor offset for each `length`-byte window, choosing the leftmost on ties."""
    anchor_length = length // 2
    n_positions = len(content) - anchor_length + 1
    prefixes = np.ndarray(n_positions, "<u8", content + bytes(8), strides=1)
    hashes = (prefixes << 8 * max(8 - anchor_length, 0)) * np.uint64(0x9E3779B97F4A7C15)
    minimizers = hashes >> 32 << 32 | np.arange(n_positions, dtype=np.uint64)

    n_covered = 1
    n_candidates = length - anchor_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    return minimizers.astype(np.uint32)


def _segment_batches(length: int, batches: Batches) -> Batches:
    """Yield each segment's range, relative anchor offset (`lead`), anchor hash and digest."""
    for batch in text_slices(batches, _SLICE_BYTES):
        texts = enumerate(batch["text"].to_pylist())
        segments = (
            segment
            for row, content in texts
            for segment in _segment_document(row, content, length)
        )
        while segment_batch := list(islice(segments, _SEGMENT_BATCH_SIZE)):
            rows, *position_columns, anchors, digests = zip(*segment_batch, strict=True)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(np.array(rows)) for name in DOCUMENT_KEY},
                    **dict(
                        zip(
                            ("start", "windows", "lead"),
                            map(np.array, position_columns),
                            strict=True,
                        )
                    ),
                    "anchor": np.array(anchors, np.uint64).view(np.int64),
                    "digest": pa.array(digests, pa.binary()),
                }
            )


def _segment_document(row: int, content: bytes, length: int) -> Iterator[tuple]:
    """Yield a document's segments chunk by chunk. Splitting one at a chunk boundary is harmless."""
    for offset in range(0, len(content) - length + 1, _WINDOWS_PER_CHUNK):
        chunk = content[offset : offset + _WINDOWS_PER_CHUNK + length - 1]
        anchor_offsets = find_anchor_offsets(chunk, length)
        bounds = [
            0,
            *(np.flatnonzero(anchor_offsets[1:] != anchor_offsets[:-1]) + 1).tolist(),
            len(anchor_offsets),
        ]
        for start, end, anchor_offset in zip(
            bounds, bounds[1:], anchor_offsets[bounds[:-1]].tolist(), strict=False
        ):
            anchor = xxh3_64_intdigest(
                chunk[anchor_offset : anchor_offset + length // 2]
            )
            digest = xxh3_128_digest(chunk[start : end + length - 1])
            yield row, offset + start, end - start, anchor_offset - start, anchor, digest


def _deduplicate_segments(segments: DataFrame, content_col: str) -> DataFrame:
    """Keep the first segment per anchor and `content_col`; `copied` flags those with duplicates."""
    position = struct(*_RANGE_COLUMNS, "lead")
    has_duplicates = (F.min(position) != F.max(position)) | F.max("copied")
    return (
        segments.groupBy("anchor", content_col)
        .agg(F.min(position).alias("first"), has_duplicates.alias("copied"))
        .select("first.*", "anchor", "copied", content_col)
    )


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Add each segment's `bytes`. Grouping before the join avoids copying the text per segment."""
    segment_list = collect_list(struct(*segments.drop(*DOCUMENT_KEY).columns)).alias(
        "segments"
    )
    joined = null_safe_join(
        texts, segments.groupBy(*DOCUMENT_KEY).agg(segment_list), DOCUMENT_KEY
    )

    def add_bytes(segment: Column) -> Column:
        content = substring("text", segment.start + 1, segment.windows + length - 1)
        return segment.withField("bytes", content)

    return joined.select(*DOCUMENT_KEY, inline(transform("segments", add_bytes)))


def _find_unique_ranges(
    variants: DataFrame, config: PassageDedupConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the window ranges in `variants` that do not count as duplicates."""
    n_suffixes = variants.agg(F.sum("windows")).first()[0] or 0
    n_partitions = max(
        get_shuffle_partitions(variants.sparkSession),
        n_suffixes // _SUFFIXES_PER_PARTITION,
    )
    unskewed, width = [], config.length
    while width > 1:
        anchor_counts = variants.groupBy("anchor").count()
        hot_anchors = scratch.store(
            anchor_counts.filter(col("count") > config.max_variants)
        )
        if hot_anchors.isEmpty():
            break
        unskewed.append(null_safe_join(variants, hot_anchors, ["anchor"], "left_anti"))
        skewed = null_safe_join(variants, hot_anchors, ["anchor"], "left_semi")
        width = ceil(width / 8)
        variants = scratch.store(
            _deduplicate_segments(
                _with_longer_anchors(skewed, config.length, width), "bytes"
            )
        )

    partition_id = pmod("anchor", lit(n_partitions))
    partitioned = union_all([*unskewed, variants]).withColumn("partition", partition_id)
    return map_groups(
        partitioned,
        ["partition"],
        partial(_find_unique_ranges_in_partition, config),
        _RANGES_SCHEMA,
    )


def _with_longer_anchors(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments into bands of up to `width` windows, by distance from the anchor.

    The core substring shared by all possible windows in a band becomes the new anchor. Equal
    windows fall in the same band, so they have equal cores.
    """
    lead, n_windows = col("lead"), col("windows")
    bands = sequence(floor((lead - n_windows + 1) / width), floor(lead / width))
    core_start = lead - col("band") * width
    core = substring("bytes", core_start + 1, lit(length - width + 1))
    band_start = greatest(core_start - width + 1, lit(0))
    band_size = least(core_start + 1, n_windows) - band_start
    return segments.withColumn("band", explode(bands)).select(
        *DOCUMENT_KEY,
        (col("start") + band_start).alias("start"),
        band_size.alias("windows"),
        (lead - band_start).alias("lead"),
        xxhash64("band", core).alias("anchor"),
        "copied",
        substring("bytes", band_start + 1, band_size + length - 1).alias("bytes"),
    )


def _find_unique_ranges_in_partition(
    config: PassageDedupConfig, segments: pa.Table
) -> pa.Table:
    sort_keys = [(name, "ascending") for name in _RANGE_COLUMNS]
    segments = segments.sort_by(sort_keys, null_placement="at_start")
    data, offsets = unpack(segments["bytes"], np.uint8)
    n_windows = segments["windows"].to_numpy()
    segment_ids = np.repeat(np.arange(len(n_windows)), n_windows)
    window_offsets = positions_within_runs(n_windows)

    # Equal windows have the same distance to their anchor, so bucket by it to keep each sort small.
    distances = segments["lead"].to_numpy()[segment_ids] - window_offsets
    bucket_ids = (distances % (len(window_offsets) // _SUFFIXES_PER_SORT + 1)).astype(
        np.uint16
    )
    bounds = np.cumsum(np.bincount(bucket_ids))[:-1]
    is_repeated = np.zeros(len(window_offsets), bool)
    for bucket in filter(len, np.split(bucket_ids.argsort(kind="stable"), bounds)):
        order, lcp = sort_suffixes(
            data, offsets[segment_ids[bucket]] + window_offsets[bucket], config.length
        )
        for positions in (order,) if config.keep_first else (order, -order):
            is_repeated[bucket[order]] |= (
                longest_previous_factors(positions, lcp, config.length) > 0
            )
    if not config.keep_first:
        is_repeated |= segments["copied"].to_numpy()[segment_ids]

    run_starts = np.flatnonzero(
        (window_offsets == 0) | (is_repeated != np.roll(is_repeated, 1))
    )
    is_unique = ~is_repeated[run_starts]
    unique_starts = run_starts[is_unique]
    lengths = np.diff(run_starts, append=len(window_offsets))[is_unique]
    ranges = segments.select(DOCUMENT_KEY).take(segment_ids[unique_starts])
    starts = (
        segments["start"].to_numpy()[segment_ids[unique_starts]]
        + window_offsets[unique_starts]
    )
    return ranges.append_column("start", [starts]).append_column("windows", [lengths])


def _find_repeated_runs(candidates: DataFrame, unique_ranges: DataFrame) -> DataFrame:
    """Subtract `unique_ranges` from `candidates`; return run boundaries per document as `edges`."""
    signed_ranges = union_all(
        ranges.select(*_RANGE_COLUMNS, lit(sign).alias("sign"))
        for ranges, sign in ((candidates, 1), (unique_ranges, -1))
    )
    start, sign = col("start"), col("sign")
    endpoints = stack(lit(2), start, sign, start + col("windows"), -sign).alias(
        "edge", "step"
    )
    return (
        signed_ranges.repartition(*DOCUMENT_KEY)
        .distinct()
        .select(*DOCUMENT_KEY, endpoints)
        .groupBy(*DOCUMENT_KEY, "edge")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )


def _remove(config: PassageDedupConfig, batches: Batches) -> Batches:
    for batch in text_slices(batches, _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        spans, deduplicated_texts = [], []
        for content, run_edges in zip(texts, batch["edges"].to_pylist(), strict=True):
            edges = _window_runs_to_byte_spans(run_edges or [], config.length)
            if config.whole_characters:
                edges = _align_to_char_boundaries(content, edges)
            spans.append(list(zip(edges[::2], edges[1::2], strict=True)))
            retained_spans = zip(
                [0, *edges[1::2]], [*edges[::2], len(content)], strict=True
            )
            deduplicated_texts.append(
                b"".join(content[start:end] for start, end in retained_spans)
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(content) for content in texts],
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
        )


def _window_runs_to_byte_spans(run_edges: list[int], length: int) -> list[int]:
    """Convert window run boundaries to byte span boundaries, merging spans that overlap or touch."""
    edges: list[int] = []
    for start, end in zip(run_edges[::2], run_edges[1::2], strict=True):
        if edges and start <= edges[-1]:
            edges[-1] = end + length - 1
        else:
            edges += start, end + length - 1
    return edges


def _align_to_char_boundaries(content: bytes, edges: list[int]) -> list[int]:
    """Shrink each span to UTF-8 character boundaries, dropping spans that become empty."""

    def is_continuation_byte(offset: int) -> bool:
        return offset < len(content) and content[offset] >> 6 == 0b10

    aligned_edges: list[int] = []
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        while start < end and is_continuation_byte(start):
            start += 1
        while start < end and is_continuation_byte(end):
            end -= 1
        if start < end:
            aligned_edges += start, end
    return aligned_edges
