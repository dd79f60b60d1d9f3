"""Top-N row selection per group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64


def nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`. Null is a valid key.

    Spark also applies this limit before the shuffle, so each input task emits at most `n` rows per
    key, regardless of skew.
    """
    # Leading with the hash lets both sorts distinguish keys without comparing strings or decimals.
    row_number = F.row_number().over(
        Window.partitionBy("_key_hash", *keys).orderBy(*order_by)
    )
    ranked_df = df.withColumn("_key_hash", xxhash64(*keys)).withColumn(
        rank_col, row_number
    )
    return ranked_df.filter(col(rank_col) <= n).drop("_key_hash")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
