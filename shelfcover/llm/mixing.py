"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated and split into blocks of equal word count.
The van der Corput sequence, mapped through the cumulative source proportions, assigns a source to
each slot, and a source's n-th slot gets its n-th block. As a result, every contiguous range of the
schedule approximates the target proportions, not just the schedule as a whole.

Only the source table (one row per source) is sorted in a single task. Documents and slots are
ranked in slices, so the corpus can be arbitrarily skewed towards one source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    xxhash64,
)

from shelfcover.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from shelfcover.operators.merge import null_safe_join
from shelfcover.operators.ordered import with_preceding_aggregates
from shelfcover.sources.storage import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bin points into 2 ** 12 grid cells so they can be matched to source ranges with an equi-join.
_GRID_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a data mix.

    Attributes:
        volume: word count of the mix, as a multiple of the corpus word count.
        max_epochs: maximum number of passes over a source.
        block_words: words per slot. Only a source's last block can be shorter.
        seed: random seed for the document order.
    """

    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 1 or self.block_words < 1:
            raise ValueError(f"not a usable recipe: {self}")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return the document key, `source` and `size` in words, materialized to read texts only once.

    Null and empty texts have size 0, and a null source is treated as a separate source. Rows with
    the same id and text are deduplicated, keeping the minimum source.
    """
    word_counts = select_keyed_texts(docs, "source").withColumn(
        "size", regexp_count("text", lit(_WORD_PATTERN))
    )
    return materialize(
        word_counts.groupBy(*DOCUMENT_KEY, col("size").cast("long").alias("size")).agg(
            F.min("source").alias("source")
        )
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = lit([float(value) for value in cycle])[source_index % len(cycle)]
    return sizes.select("source").distinct().withColumn("weight", weight)


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget across sources, returning `source`, `source_size` and `target`.

    Each target is capped at `max_epochs` times the source size, with the excess redistributed by
    weight. Sources without a positive weight get 0, and duplicate weight rows are summed.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = null_safe_join(
        source_sizes, source_weights.filter(col("weight") > 0), ["source"], "left"
    )

    # Water-filling: sources reach their caps in this order. Each row computes a level assuming
    # that only the preceding sources are capped; the true level is the maximum of these.
    cap = col("source_size") * config.max_epochs
    saturation_window = Window.orderBy(cap / col("weight"), "source")
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_window = Window.orderBy((cap / col("weight")).desc(), desc("source"))
    word_budget = F.sum("source_size").over(Window.partitionBy()) * config.volume
    level = (word_budget - coalesce(F.sum(cap).over(preceding_window), lit(0))) / F.sum(
        "weight"
    ).over(remaining_window)
    allocation = coalesce(
        F.max("level").over(Window.partitionBy()) * col("weight"), lit(0.0)
    )
    return materialize(
        sources.withColumn("level", level).select(
            "source", "source_size", least(cap, allocation).alias("target")
        )
    )


def build_mix(sizes: DataFrame, targets: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix as document chunks, to be read in `slot` and `slot_offset` order.

    Each chunk has the document key, `source`, `epoch` (0-based), `first_word` and `words`. Each
    source contributes its target, rounded to whole words, so its last document may be truncated.
    Documents without words produce no chunks. The result depends on the seed, not on input order.
    """
    quotas = targets.select(
        "source", "source_size", F.round("target").cast("long").alias("quota")
    ).filter(col("quota") > 0)
    num_blocks = _int_div(col("quota") - 1, config.block_words) + 1
    slots = schedule_blocks(quotas.select("source", num_blocks.alias("blocks")))
    return null_safe_join(
        _build_shuffled_blocks(sizes, quotas, config), slots, ["source", "block"]
    ).select(
        "slot", "slot_offset", *DOCUMENT_KEY, "source", "epoch", "first_word", "words"
    )


def schedule_blocks(block_counts: DataFrame) -> DataFrame:
    """Assign a `slot` to each `source` and `block`, given rows of (`source`, `blocks`).

    The first 2 ** k van der Corput points are a permutation of 2 ** k evenly spaced positions. Each
    source is assigned one position per block, so it gets exactly the slots it needs. Points at
    unassigned positions are skipped, which leaves gaps in the slot numbers.
    """
    total_blocks = block_counts.agg(F.sum("blocks")).first()[0] or 0
    bits = max(total_blocks - 1, 1).bit_length()
    cell_bits = max(bits - _GRID_BITS, 0)

    end = F.sum("blocks").over(Window.orderBy("source"))
    source_ranges = block_counts.select(
        "source", (end - col("blocks")).alias("low"), (end - 1).alias("high")
    )
    cells = sequence(shiftright("low", cell_bits), shiftright("high", cell_bits))

    point = sum(
        shiftleft(shiftright("slot", bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    slots = (
        block_counts.sparkSession.range(2**bits)
        .toDF("slot")
        .withColumn("point", point)
        .withColumn("cell", shiftright("point", cell_bits))
        .join(source_ranges.withColumn("cell", explode(cells)), "cell")
        .filter(col("point").between(col("low"), col("high")))
        .select("source", "slot")
    )
    ranked = with_preceding_aggregates(
        slots, ["source"], ["slot"], {"block": (F.sum, lit(1))}
    )
    return ranked.fillna({"block": 0})


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `first_slot` per document."""
    sampled = chunks.groupBy(*DOCUMENT_KEY).agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
    )
    documents = null_safe_join(sizes, sampled, DOCUMENT_KEY, "left").fillna(
        {"taken": 0}
    )
    return null_safe_join(documents, targets, ["source"]).select(
        "doc_id", "size", "source_size", "target", "taken", "first_slot"
    )


def _build_shuffled_blocks(
    sizes: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Reshuffle each source's documents every epoch and split its word quota into blocks."""
    epochs = sequence(
        lit(0), _int_div(col("quota") - 1, col("source_size")).cast("int")
    )
    doc_epochs = (
        null_safe_join(sizes.filter(col("size") > 0), quotas, ["source"])
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64(lit(config.seed), "epoch", *DOCUMENT_KEY))
    )
    doc_offsets = with_preceding_aggregates(
        doc_epochs,
        ["source"],
        ["epoch", "draw", *DOCUMENT_KEY],
        {"start": (F.sum, col("size"))},
    ).fillna({"start": 0})

    block_size = config.block_words
    start = col("start")
    end = least(start + col("size"), col("quota"))
    block_start = col("block") * block_size
    chunk_start = greatest(start, block_start)
    return (
        doc_offsets.filter(start < col("quota"))
        .withColumn(
            "block",
            explode(
                sequence(_int_div(start, block_size), _int_div(end - 1, block_size))
            ),
        )
        .withColumns(
            {
                "slot_offset": chunk_start - block_start,
                "first_word": chunk_start - start,
                "words": least(end, block_start + block_size) - chunk_start,
            }
        )
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
