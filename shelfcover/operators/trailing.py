"""Trailing moving averages that scale to large or skewed groups.

A window function processes each group in a single task. Groups too large for that are
range-partitioned, and each partition gets a copy of the preceding rows that its first windows need.
The result is the same. Range boundaries use the sort columns, so only tied rows must stay together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    collect_set,
    desc,
    desc_nulls_first,
    explode,
    lit,
    spark_partition_id,
)

from shelfcover.operators.merge import null_safe_join, union_all
from shelfcover.operators.ranking import nulls_last, top_per_key
from shelfcover.operators.sizing import fits_one_task, task_rows
from shelfcover.session import get_shuffle_partitions
from shelfcover.sources.storage import materialize

# Keep range partitions (slices) well below the task row limit so they spread evenly across tasks.
_SLICES_PER_TASK = 16


@dataclass(frozen=True)
class SeriesSpec:
    """The grouping and sort columns that define a series.

    Attributes:
        keys: the grouping columns.
        order: the sort columns within a group, ascending with nulls last.
        ties: tie-breaker columns. Rows that tie on `order` must have the same value to average.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ties: Sequence[str] = ()


def with_trailing_means(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    window_sizes: Mapping[str, int],
    group_bound: int | None = None,
) -> DataFrame:
    """Add a trailing mean of `value_col` for each output column and row count in `window_sizes`.

    Each window ends at the current row. Nulls count toward its size but are not averaged.
    `group_bound` is a guaranteed upper bound on the row count of any group; if it is missing or
    too large, group sizes are counted first.
    """
    if fits_one_task(df, group_bound):
        return _with_means(df, series, value_col, window_sizes)

    keys, max_task_rows = series.keys, task_rows(df)
    skewed_keys_df = materialize(
        df.groupBy(*keys).count().filter(col("count") > max_task_rows)
    )
    skewed_row_count = skewed_keys_df.agg(F.sum("count")).first()[0]
    if skewed_row_count is None:
        return _with_means(df, series, value_col, window_sizes)

    # Range boundaries are sampled, so materialize to give both branches the same partitions.
    num_tasks = min(
        skewed_row_count // max_task_rows, get_shuffle_partitions(df.sparkSession)
    )
    skewed_df = null_safe_join(
        df, skewed_keys_df, keys, "left_semi"
    ).repartitionByRange(num_tasks * _SLICES_PER_TASK, *keys, *nulls_last(series.order))
    partitioned_df = materialize(skewed_df.withColumn("_slice", spark_partition_id()))
    values_df = partitioned_df.select(*keys, *series.order, value_col, "_slice")
    overlap_df = _build_overlap_rows(values_df, series, max(window_sizes.values()) - 1)
    original_df = union_all(
        [null_safe_join(df, skewed_keys_df, keys, "left_anti"), partitioned_df]
    )
    combined_df = union_all([original_df.withColumn("_is_own", lit(True)), overlap_df])
    averaged_df = _with_means(combined_df, series, value_col, window_sizes, "_slice")
    return averaged_df.filter("_is_own").drop("_slice", "_is_own")


def _build_overlap_rows(
    partitioned_df: DataFrame, series: SeriesSpec, lookback: int
) -> DataFrame:
    """Copy the preceding `lookback` rows into each partition. They may span several small ones."""
    reverse_order = [desc_nulls_first(name) for name in series.order]
    tails_df = top_per_key(
        partitioned_df, [*series.keys, "_slice"], reverse_order, lookback, "_from_end"
    )
    window = Window.partitionBy(*series.keys).orderBy("_slice", desc("_from_end"))
    target_partitions = collect_set("_slice").over(window.rowsBetween(0, lookback))
    return (
        tails_df.withColumn(
            "_borrowers", array_remove(target_partitions, col("_slice"))
        )
        .withColumn("_slice", explode("_borrowers"))
        .drop("_from_end", "_borrowers")
    )


def _with_means(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    window_sizes: Mapping[str, int],
    *extra_keys: str,
) -> DataFrame:
    order_by = nulls_last([*series.order, *series.ties])
    window = Window.partitionBy(*series.keys, *extra_keys).orderBy(*order_by)
    return df.withColumns(
        {
            name: avg(value_col).over(window.rowsBetween(1 - size, 0))
            for name, size in window_sizes.items()
        }
    )
