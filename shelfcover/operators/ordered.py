"""Running aggregates that scale to large or skewed groups.

A window function processes each group in a single task, so a plain window is used only when the
caller guarantees that every group is small. Otherwise the rows are range-partitioned, and only one
partial aggregate per group and partition is exchanged between partitions. Both plans are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from shelfcover.operators.sizing import fits_one_task
from shelfcover.sources.storage import materialize

# An aggregate that can merge its own partial results, such as `F.sum` or `F.max`, and its input.
Aggregate = tuple[Callable[[Column], Column], Column]


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Aggregate],
    group_bound: int | None = None,
) -> DataFrame:
    """Add aggregates over all preceding rows in each group. The first row of a group gets null.

    `group_bound` is a guaranteed upper bound on the row count of any group, if one is known.
    """
    if fits_one_task(df, group_bound):
        return df.withColumns(_aggregate_preceding_rows(aggregates, keys, order_by))

    # Range boundaries are sampled, so materialize to give both branches the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_group": struct(lit(0), *keys),
                "_slice": spark_partition_id(),
                **{name: value for name, (_, value) in aggregates.items()},
            }
        )
    )
    merge_aggs = {
        name: (agg_func, col(name)) for name, (agg_func, _) in aggregates.items()
    }
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in merge_aggs.items()
            ]
        )
        .withColumns(_aggregate_preceding_rows(merge_aggs, ["_group"], ["_slice"]))
    )
    # Seed each group in a partition with one extra row that aggregates all preceding partitions.
    return (
        partitioned_df.withColumn("_is_own", lit(True))
        .unionByName(
            offsets_df.withColumn("_is_own", lit(False)), allowMissingColumns=True
        )
        .withColumns(
            _aggregate_preceding_rows(
                merge_aggs, ["_group", "_slice"], ["_is_own", *order_by]
            )
        )
        .filter("_is_own")
        .drop("_group", "_slice", "_is_own")
    )


def _aggregate_preceding_rows(
    aggregates: Mapping[str, Aggregate],
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: agg_func(value).over(window)
        for name, (agg_func, value) in aggregates.items()
    }
