"""Repartitioning of wide rows, sized by row count, so that several steps can reuse one shuffle."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from shelfcover.operators.ranking import first_per_key
from shelfcover.operators.sizing import task_rows
from shelfcover.sources.storage import create_literal_df

# Session config key and default for the maximum average row count per partition.
PARTITION_ROWS_SETTING = "spark.shelfcover.dealtRows"
_DEFAULT_PARTITION_ROWS = 250_000

# Minimum row count that justifies an extra task on an idle core.
_MIN_ROWS_PER_TASK = 50_000

# The overhead of creating a file, as the approximate number of rows written in the same time.
FILE_ROWS = 2_000

_NUM_BUCKETS = 64

# Co-located series are distinguished by a hash with this many values, which is cheap to sort.
_NUM_SORT_RUNS = 2**16

# With this many groups per task, hash partitioning gives roughly balanced partitions.
_GROUPS_PER_TASK = 16


def estimate_num_partitions(df: DataFrame, row_count: int) -> int:
    """Estimate the number of partitions needed for `row_count` wide rows."""
    spark = df.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(2, parallelism, ceil(row_count / _get_partition_rows(df)))


def collect_skewed_groups(counts_df: DataFrame) -> Column:
    """Return an aggregate that collects each `group` whose `count` is too large to leave unsplit.

    Each holds at least a fixed fraction of a task's rows, so there are only a few per task.
    """
    is_skewed = col("count") > min(
        _get_partition_rows(counts_df) // _GROUPS_PER_TASK, task_rows(counts_df)
    )
    return collect_list(when(is_skewed, col("group")))


def skew_aware_partition_key(
    series_keys: Sequence[str], skewed_hashes: Collection[int]
) -> Column:
    """Hash the first of `series_keys`, or all of them if its `xxhash64` is in `skewed_hashes`.

    Partitioning by this key co-locates a small group's series and spreads out a skewed group's.
    """
    is_skewed = xxhash64(series_keys[0]).isin(list(skewed_hashes))
    return when(is_skewed, F.hash(*series_keys)).otherwise(F.hash(series_keys[0]))


def first_per_key_clustered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    series_keys: Sequence[str],
    label: Column | None = None,
) -> DataFrame:
    """Keep the first row per key, clustering the result by `series_keys`, a subset of `keys`.

    Rows in a series share most values, so clustering improves compression in this shuffle, later
    shuffles and output files. `label` is an optional low-cardinality string derived from the keys.
    If given, each task gets a range of labels or part of one label, so the result can be written
    partitioned by label without another shuffle.

    The larger the table, the fewer rows of each series a task reads. Series that share their first
    key column are therefore also clustered, except in skewed groups (see `collect_skewed_groups`).

    Rows are counted eagerly. If a series is too large for one task, they are also deduplicated
    before clustering.
    """
    label_col = (lit("") if label is None else label).alias("label")
    group_hash = xxhash64(series_keys[0])
    counts_df = df.groupBy(label_col, group_hash.alias("group")).count()
    stats_df = counts_df.groupBy("label").agg(
        F.sum("count"), F.max("count"), collect_skewed_groups(counts_df)
    )
    label_stats = sorted(stats_df.collect())
    skewed_hashes = {h for *_, hashes in label_stats for h in hashes}
    if any(max_size > task_rows(df) for _, _, max_size, _ in label_stats):
        if _has_skewed_series(
            df.filter(group_hash.isin(list(skewed_hashes))), series_keys, label_col
        ):
            df = first_per_key(df, keys, order_by)
    label_costs = {
        value: size + (0 if label is None else FILE_ROWS)
        for value, size, *_ in label_stats
    }
    *offsets, total_cost = accumulate(label_costs.values(), initial=0)
    num_partitions = estimate_num_partitions(df, total_cost)

    partition_key = skew_aware_partition_key(series_keys, skewed_hashes)
    if label is None or not label_stats:
        keyed_df = df.withColumn("_part", partition_key)
        return first_per_key_partitioned(
            keyed_df, keys, order_by, series_keys, "_part", num_partitions
        ).drop("_part")
    partition_hash = xxhash64(series_keys[0], partition_key)
    sort_run = pmod(F.hash(*series_keys), _NUM_SORT_RUNS)
    group_cols = ["_place", "_task", *keys]
    label_ranges = zip(label_costs, offsets, label_costs.values(), strict=True)
    label_ranges = create_literal_df(
        df.sparkSession, label_ranges, "_label string, _start long, _size long"
    )
    assigned_df = (
        df.join(broadcast(label_ranges), label == col("_label"), "left")
        .withColumn("_place", col("_start") + pmod(partition_hash, col("_size")))
        .withColumn("_task", (col("_place") / total_cost * num_partitions).cast("int"))
        .withColumn("_place", col("_place") * _NUM_SORT_RUNS + sort_run)
    )
    partitioned_df = assigned_df.sortWithinPartitions(group_cols).repartitionById(
        num_partitions, "_task"
    )
    return _first_per_group(partitioned_df, group_cols, order_by).select(df.columns)


def first_per_key_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    series_keys: Sequence[str],
    partition_col: str,
    num_partitions: int,
) -> DataFrame:
    """Deduplicate like `first_per_key_clustered`, partitioning by `series_keys[0]` and `partition_col`.

    Rows with the same key must share a `partition_col` value, and each value's rows must fit in one
    task. Downstream windows that partition by both columns need no additional shuffle.
    """
    partition_hash = xxhash64(series_keys[0], partition_col)
    sort_run = pmod(F.hash(*series_keys), _NUM_SORT_RUNS)
    group_cols = ["_place", partition_col, *keys]
    keyed_df = df.withColumn(
        "_place", shiftright(partition_hash, 32) * _NUM_SORT_RUNS + sort_run
    )
    partitioned_df = keyed_df.sortWithinPartitions(group_cols).repartition(
        num_partitions, series_keys[0], partition_col
    )
    return _first_per_group(partitioned_df, group_cols, order_by).select(df.columns)


def _first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1)


def _has_skewed_series(
    df: DataFrame, series_keys: Sequence[str], label: Column
) -> bool:
    bucket_counts_df = df.groupBy(
        label, pmod(xxhash64(*series_keys), _NUM_BUCKETS)
    ).count()
    label_stats = (
        bucket_counts_df.groupBy("label").agg(F.sum("count"), F.max("count")).collect()
    )
    return any(
        max_size - total / _NUM_BUCKETS > task_rows(df)
        for _, total, max_size in label_stats
    )


def _get_partition_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(PARTITION_ROWS_SETTING, str(_DEFAULT_PARTITION_ROWS))
    )
