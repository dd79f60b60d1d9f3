"""Build hash-partitioned word n-gram count tables and join them back to the documents' n-grams.

The plan is relational: explode the n-grams, group them by key into a count table, and join that
back. Two optimizations keep the shuffle near nine bytes per n-gram. First, each block of documents
pre-aggregates its n-grams, so even the most frequent is sent once per block and there are no hot
keys. Second, a block's n-grams for one hash partition are shuffled as a single row of packed
arrays, and the lookup returns only the counts, in the same order.

Blocks and partitions have a bounded size, so a large corpus has millions of both. At that scale,
aggregation is multi-level: n-grams are summed by coarse hash range, then repartitioned into finer
ones. This avoids tiny rows and limits each task's fan-in to a few thousand tasks.

N-grams are identified by a 64-bit hash. With 10 ** 12 distinct n-grams, one in 18 million collides
with another and shares its count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size
from xxhash import xxh3_64_intdigest

from shelfcover.llm.arrays import (
    pack,
    positions_within_runs,
    splitmix64,
    split_words,
    unpack,
)
from shelfcover.llm.corpus import DOCUMENT_KEY, select_keyed_texts, sanitize_utf8
from shelfcover.llm.tasks import (
    Batches,
    map_batches,
    map_cogroups,
    map_groups,
    text_slices,
)
from shelfcover.session import get_shuffle_partitions

BLOCK_BYTES = 4 * 2**20
MAX_FAN_OUT = 2**13
_PARTITION_WORDS = 2**20

# Above this limit, each task processes several partitions sequentially.
_MAX_TASKS = 2**15

_BLOCKS_SCHEMA = (
    "block long, n_words long, documents array<struct<doc_id: long, text_hash: long>>, "
    "lengths binary, vocabulary binary, words binary"
)

# Most counts fit in one byte. The rest store an overflow marker, with the value in `large_counts`.
_NGRAMS_SCHEMA = (
    "block long, partition int, keys binary, counts binary, large_counts binary"
)
_JOINED_COUNTS_SCHEMA = "block long, partition int, counts binary, large_counts binary"
_COUNT_OVERFLOW_MARKER = 255


@dataclass(frozen=True)
class Block:
    """A batch of documents represented as word hashes.

    Attributes:
        number: base id. Adding a document's index in the block gives an id unique in the corpus.
        documents: document keys.
        lengths: word count of each document.
        words: concatenated word hashes of all documents.
    """

    number: int
    documents: pa.RecordBatch
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def at(cls, rows: pa.RecordBatch | pa.Table, index: int) -> Block:
        """Deserialize one row of `build_word_blocks` output."""

        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(rows[name][index].as_py(), dtype)

        return cls(
            rows["block"][index].as_py(),
            pa.RecordBatch.from_struct_array(rows["documents"][index].values),
            read_array("lengths", np.int64),
            read_array("vocabulary", np.uint64)[
                _from_byte_planes(read_array("words", np.uint8))
            ],
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each word's document within the block."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def places(self) -> np.ndarray:
        """The 0-based position of each word within its document."""
        return positions_within_runs(self.lengths)

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the `order`-word n-gram ending at each word, truncated at the document's start."""
        hashes = self.words
        for _ in range(order - 1):
            hashes = splitmix64(np.roll(hashes, 1) * (self.places > 0)) + self.words
        return hashes


# Returns a block's distinct n-grams in ascending order and its partial count for each.
NgramCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class PartitionLayout:
    """Count table layout: `fan_out` ** `levels` hash partitions, distributed across `tasks`."""

    fan_out: int
    levels: int
    tasks: int

    @classmethod
    def for_words(cls, spark: SparkSession, num_words: int) -> PartitionLayout:
        """Size a layout for the n-grams of `num_words` words, using as few levels as possible."""
        num_partitions = max(
            get_shuffle_partitions(spark), num_words // _PARTITION_WORDS, 2
        )
        levels = ceil(log(num_partitions, MAX_FAN_OUT))
        return cls(
            ceil(num_partitions ** (1 / levels)),
            levels,
            min(num_partitions, _MAX_TASKS),
        )


def corpus_size(blocks: DataFrame) -> tuple[int, int]:
    """Return the document count and word count of materialized blocks."""
    num_docs, num_words = blocks.agg(F.sum(size("documents")), F.sum("n_words")).first()
    return num_docs or 0, num_words or 0


def build_word_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per `Block`. Words are split on ASCII whitespace and lowercased per character.

    Block boundaries depend on input order, so materialize the result before reading it twice.
    """

    def tokenize_batches(batches: Batches) -> Batches:
        block_id = TaskContext.get().partitionId() << 36
        for rows in text_slices(batches, block_bytes):
            vocabulary, indices, offsets = split_words(rows["text"])
            lowercase_words = (
                pc.utf8_lower(vocabulary)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            hashes = np.fromiter(map(xxh3_64_intdigest, lowercase_words), np.uint64)
            keys = rows.select(DOCUMENT_KEY).to_struct_array()
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "n_words": [len(indices)],
                    "documents": pa.ListArray.from_arrays([0, len(rows)], keys),
                    "lengths": [np.diff(offsets).tobytes()],
                    "vocabulary": [hashes.tobytes()],
                    "words": [_to_byte_planes(indices)],
                }
            )
            block_id += len(rows)

    return map_batches(
        sanitize_utf8(select_keyed_texts(docs)), tokenize_batches, _BLOCKS_SCHEMA
    )


def join_counts(
    blocks: DataFrame,
    count_fn: NgramCounter,
    layout: PartitionLayout,
    reference_blocks: DataFrame | None = None,
) -> DataFrame:
    """Look up each n-gram's total count in `reference_blocks`, per `block` and hash `partition`.

    `reference_blocks` defaults to `blocks`. The task that aggregates a partition of the count table
    also joins it, so the table needs no separate shuffle.
    """

    def explode_ngrams(
        df: DataFrame, needs_lookup: bool, adds_counts: bool
    ) -> DataFrame:
        rows = map_batches(
            df,
            partial(_emit_partitioned_counts, count_fn, layout.fan_out),
            _NGRAMS_SCHEMA,
        )
        return rows.withColumns({"asks": lit(needs_lookup), "adds": lit(adds_counts)})

    rows = explode_ngrams(
        blocks, needs_lookup=True, adds_counts=reference_blocks is None
    )
    if reference_blocks is not None:
        rows = rows.unionByName(
            explode_ngrams(reference_blocks, needs_lookup=False, adds_counts=True)
        )
    return _lookup_counts(rows, layout, level=1)


def map_blocks_with_counts(
    blocks: DataFrame,
    counts: DataFrame,
    layout: PartitionLayout,
    map_fn: Callable[[Block, pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to each block and its `join_counts` rows, sorted in key order."""

    def process_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return pa.table(map_fn(Block.at(block, 0), block_counts.sort_by("partition")))

    inputs = [df.repartition(layout.tasks, "block") for df in (blocks, counts)]
    return map_cogroups(*inputs, ["block"], process_block, schema)


def unpack_counts(rows: pa.Table) -> np.ndarray:
    """Unpack and concatenate the rows' counts. A block has one count per `NgramCounter` key."""
    counts = unpack(rows["counts"], np.uint8)[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = unpack(rows["large_counts"], np.int64)[0]
    return counts


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW_MARKER)
    return {
        "counts": pack(
            np.minimum(counts, _COUNT_OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large_counts": pack(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }


def _emit_partitioned_counts(
    count_fn: NgramCounter, num_partitions: int, batches: Batches
) -> Batches:
    for batch in batches:
        for block in (Block.at(batch, index) for index in range(len(batch))):
            yield _split_by_partition(block.number, *count_fn(block), num_partitions)


def _split_by_partition(
    block_id: int, keys: np.ndarray, counts: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Split sorted keys and their counts into equal-width hash ranges."""
    partition_ids = ((keys >> 32) * num_partitions >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
    offsets = np.append(starts, len(keys))
    id_columns = {
        "block": np.full(len(starts), block_id),
        "partition": partition_ids[starts],
    }
    return pa.record_batch(
        id_columns | {"keys": pack(keys, offsets)} | _pack_counts(counts, offsets)
    )


def _lookup_counts(rows: DataFrame, layout: PartitionLayout, level: int) -> DataFrame:
    """Aggregate counts recursively and join the totals back to the rows that request them.

    Before the last level, each partition is salted into several `relay` groups, each of which acts
    as a block at the next level.
    """
    num_salts = layout.fan_out ** (layout.levels - level)
    salted_key = col("partition") * num_salts + pmod(F.hash("block"), lit(num_salts))
    salted = rows.withColumn("relay", salted_key)
    if num_salts == 1:
        return map_groups(
            salted.repartitionById(layout.tasks, "relay"),
            ["relay"],
            _join_partition_counts,
            _JOINED_COUNTS_SCHEMA,
        )

    def aggregate_and_split(group: pa.Table) -> pa.Table:
        keys, counts, _ = _sum_counts(group)
        relay_id = group["relay"][0].as_py()
        num_partitions = layout.fan_out ** (level + 1)
        return pa.table(_split_by_partition(relay_id, keys, counts, num_partitions))

    salted = salted.repartition(layout.tasks, "relay")
    partial_counts = map_groups(salted, ["relay"], aggregate_and_split, _NGRAMS_SCHEMA)
    next_level_rows = partial_counts.withColumns(
        dict.fromkeys(["asks", "adds"], lit(True))
    )
    totals = _lookup_counts(next_level_rows, layout, level + 1).withColumn(
        "relay", col("block").cast("int")
    )
    totals_by_relay = totals.repartition(layout.tasks, "relay")
    return map_cogroups(
        salted,
        totals_by_relay,
        ["relay"],
        _join_partition_counts,
        _JOINED_COUNTS_SCHEMA,
    )


def _sum_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, and each input key's index into both."""
    keys, offsets = unpack(rows["keys"], np.uint64)
    adds_counts = np.repeat(rows["adds"].to_numpy(), np.diff(offsets))
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    return (
        unique_keys,
        np.bincount(key_indices, unpack_counts(rows) * adds_counts).astype(np.int64),
        key_indices,
    )


def _join_partition_counts(rows: pa.Table, totals: pa.Table | None = None) -> pa.Table:
    """Return counts for rows flagged `asks`, from the next level's `totals` or else local sums."""
    _, counts, key_indices = _sum_counts(rows)
    if totals is not None:
        counts = unpack_counts(totals.sort_by("partition"))
    offsets = unpack(rows["counts"], np.uint8)[1]
    id_columns = {name: rows[name] for name in ("block", "partition")}
    return pa.table(id_columns | _pack_counts(counts[key_indices], offsets)).filter(
        rows["asks"]
    )


def _to_byte_planes(indices: np.ndarray) -> bytes:
    """Group the indices' bytes by position, so the mostly zero high-order bytes compress well."""
    return indices.view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    return planes.reshape(4, -1).T.ravel().view(np.int32)
