"""Union, join, upsert and diff operators for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Maximum size of the filter in `split_by_bloom_filter`, in 64-bit words.
_BLOOM_FILTER_WORDS = 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns with null-safe equality. Supports inner, left, semi and anti joins.

    Adaptive query execution splits a skewed partition only if the join doesn't share its shuffle
    with an upstream or downstream aggregate or window. A null-safe join is partitioned differently
    from those, so use it for skewed keys even when they can't be null.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `other_df` and rows whose key definitely isn't.

    Uses a bounded-size Bloom filter without shuffling `df`, so a later exact join only needs to
    shuffle the possible matches. Keys are cast to their types in `df`, and null matches null.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, _BLOOM_FILTER_WORDS)
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    keys_df = other_df.select(
        [col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return probed_df.filter(is_set).select(df.columns), probed_df.filter(
        ~is_set
    ).select(df.columns)


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    rebalance_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace target rows that match `updates_df` by key and insert new rows. Nothing is deleted.

    Of the retained target rows, only Bloom filter false positives are shuffled. Those are
    rebalanced by `rebalance_cols`.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(target_df, updates_df, keys)
    false_positives_df = null_safe_join(
        candidates_df, updates_df.select(*keys), keys, "left_anti"
    )
    return unmatched_df.unionByName(
        false_positives_df.hint("rebalance", *rebalance_cols)
    ).unionByName(updates_df)


def differing_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed_df = left_df.withColumn("_side", lit(1)).unionByName(
        right_df.withColumn("_side", lit(-1))
    )
    count_diff_df = signed_df.groupBy(left_df.columns).agg(
        F.sum("_side").alias("_balance")
    )
    return count_diff_df.filter(col("_balance") != 0).drop("_balance")
