"""Size checks that choose between the default plan and one for skewed keys or large lookups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    greatest,
    least,
    lit,
    octet_length,
    xxhash64,
)

from shelfcover.operators.merge import union_all

# Session config keys and defaults: the maximum rows per group to sort in a single task, and the
# maximum total bytes of lookup tables to broadcast for one join key.
TASK_ROWS_SETTING = "spark.shelfcover.taskRows"
BROADCAST_BYTES_SETTING = "spark.shelfcover.broadcastBytes"
_DEFAULT_TASK_ROWS = 250_000
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Hash table memory overhead per cell, in addition to its string length.
_CELL_OVERHEAD_BYTES = 24

# Lookups are not pre-joined if the result would exceed this multiple of their combined size.
_MAX_INFLATION = 4


@dataclass(frozen=True)
class LookupSize:
    """Upper bounds on the size of lookup tables that share a join key.

    Attributes:
        most_matches: the maximum fan-out of a single key when joined to all the lookups.
        separate_bytes: the combined in-memory size of the individual lookups.
        joined_bytes: the size of their full outer join. Keys duplicated in several lookups inflate it.
    """

    most_matches: int = 1
    separate_bytes: int = 0
    joined_bytes: int = 0

    @property
    def stays_small_joined(self) -> bool:
        """Whether the pre-joined lookups stay within `_MAX_INFLATION` times their combined size."""
        return self.joined_bytes <= _MAX_INFLATION * self.separate_bytes


def task_rows(df: DataFrame) -> int:
    """Return the session's limit on rows per group to sort in a single task."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def fits_one_task(df: DataFrame, group_bound: int | None) -> bool:
    """Return whether the group size bound is known and small enough for a plain window."""
    return group_bound is not None and group_bound <= task_rows(df)


def prepare_lookups(
    lookups: Sequence[DataFrame], join_key: str, size: LookupSize
) -> list[DataFrame]:
    """Return the lookups with join hints, ready to left-join to a large table in sequence.

    The lookups are pre-joined so that the large table needs only one join, unless that would cause
    excessive fan-out. They are broadcast if small enough; otherwise a sort-merge join is used.
    """
    hint = "broadcast" if fits_broadcast(lookups[0], size) else "merge"
    if size.stays_small_joined:
        lookups = [
            reduce(lambda left, right: left.join(right, join_key, "full"), lookups)
        ]
    return [lookup.hint(hint) for lookup in lookups]


def fits_broadcast(df: DataFrame, size: LookupSize) -> bool:
    """Return whether `prepare_lookups` broadcasts lookups of this size in this session."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (
        size.joined_bytes if size.stays_small_joined else size.separate_bytes
    ) <= threshold


def estimate_max_group_rows(df: DataFrame, keys: Sequence[Column | str]) -> int:
    """Return an upper bound on the row count per key. Only the key columns are read."""
    sizes_df = df.groupBy(xxhash64(*keys)).count()
    return sizes_df.agg(F.max("count")).first()[0] or 0


def measure_lookups(
    lookup_groups: Sequence[Sequence[DataFrame]], join_key: str
) -> list[LookupSize]:
    """Estimate the size of each group of lookups in a single query, without joins."""
    row_sizes_df = union_all(
        df.select(
            lit(group_id).alias("group"),
            lit(index).alias("place"),
            join_key,
            _estimate_row_bytes(df),
        )
        for group_id, lookups in enumerate(lookup_groups)
        for index, df in enumerate(lookups)
    )
    row_counts = [
        count_if(col("place") == index) for index in range(max(map(len, lookup_groups)))
    ]
    fan_out = prod(greatest(count, lit(1.0)) for count in row_counts)
    lookups_with_key = sum(least(count, lit(1)) for count in row_counts)
    stats_df = (
        row_sizes_df.groupBy("group", join_key)
        .agg(
            fan_out.alias("matches"),
            (F.count("*") * F.max("bytes")).alias("separate"),
            (fan_out * lookups_with_key * F.max("bytes")).alias("joined"),
        )
        .groupBy("group")
        .agg(F.max("matches"), F.sum("separate"), F.sum("joined"))
    )
    sizes_by_group = {
        group_id: LookupSize(*map(int, stats))
        for group_id, *stats in stats_df.collect()
    }
    return [
        sizes_by_group.get(group_id, LookupSize())
        for group_id in range(len(lookup_groups))
    ]


def _estimate_row_bytes(df: DataFrame) -> Column:
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    overhead = _CELL_OVERHEAD_BYTES * len(df.columns)
    return (octet_length(concat_ws("", *string_cols)) + overhead).alias("bytes")
