"""An exact similarity join for strings at most two edits apart, without comparing all pairs.

Each target is split into segments. Two edits affect at most two segments, so the others appear
unchanged in any matching probe, offset by preceding insertions or deletions. Strings are therefore
bucketed by a blocking key built from all but two segments. Names made of common words can produce
oversized buckets. Members of a bucket differ only in the two excluded segments, so those are split
recursively until the bucket is small or the remaining substrings are too short to split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)

from shelfcover.operators.merge import null_safe_join, union_all
from shelfcover.session import get_shuffle_partitions
from shelfcover.sources.storage import ScratchSpace, materialize

MAX_EDITS = 2

# A bucket is compared pairwise, without further splitting, if either side has at most this many rows.
SMALL_BUCKET = 32

_NUM_SEGMENTS = 6


def edit_distance_join(probes: DataFrame, targets: DataFrame, scope: str) -> DataFrame:
    """Return every (`scope`, `probe`, `target`, `distance`) within Levenshtein distance `MAX_EDITS`.

    The inputs need a `probe` and a `target` column respectively. Only strings with the same value
    in the `scope` column can match.
    """
    bucketed_df = _init_buckets(probes, scope, "probe").unionByName(
        _init_buckets(targets, scope, "target")
    )
    # Bucket expansion multiplies the rows, so input size is a poor guide to the partitions needed.
    num_partitions = get_shuffle_partitions(bucketed_df.sparkSession)
    candidate_dfs, stale_dfs = [], []
    with ScratchSpace(bucketed_df.sparkSession) as scratch:
        while True:
            bucketed_df = scratch.store(
                _expand_buckets(
                    bucketed_df.repartition(num_partitions, "text").distinct()
                )
            )
            scratch.release(*stale_dfs)
            shared_df = scratch.store(_filter_shared_buckets(bucketed_df))
            oversized_df, small_df = shared_df.filter("is_crowded"), shared_df.filter(
                "NOT is_crowded"
            )
            comparable_df = null_safe_join(
                bucketed_df, small_df, ["bucket"], "left_semi"
            )
            candidate_dfs.append(
                materialize(_match_within_buckets(comparable_df, scope))
            )
            if oversized_df.isEmpty():
                break
            stale_dfs = [bucketed_df, shared_df]
            bucketed_df = null_safe_join(
                bucketed_df, oversized_df, ["bucket"], "left_semi"
            )

    distance = _bounded_edit_distance("probe", "target")
    return (
        union_all(candidate_dfs)
        .distinct()
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )


def _init_buckets(df: DataFrame, scope: str, side: str) -> DataFrame:
    """Create one bucket per scope. `rest` is the substring not yet covered by the bucket key."""
    distinct_df = df.select(scope, col(side).alias("text")).dropna().distinct()
    return distinct_df.withColumns(
        {
            "is_probe": lit(side == "probe"),
            "bucket": xxhash64(scope),
            "rest": col("text"),
        }
    )


def _expand_buckets(bucketed_df: DataFrame) -> DataFrame:
    """Explode each row into a bucket for every pair of segments that can be excluded from `rest`.

    Probes are split on the target's boundaries, once per possible length change of the two segments.
    """
    length_deltas = when(col("is_probe"), lit([-1, 0, 1])).otherwise(lit([0]))
    first, second = col("first"), col("second")
    middle_shift = col("first_growth")
    end_shift = middle_shift + col("second_growth")
    target_length = length("rest") - end_shift

    def get_offset(segment: Column) -> Column:
        return floor(segment * target_length / _NUM_SEGMENTS).cast("int")

    def get_substring(start: Column, end: Column) -> Column:
        return substring("rest", start + 1, end - start)

    first_start = get_offset(first)
    first_end = get_offset(first + 1) + middle_shift
    second_start = get_offset(second) + middle_shift
    second_end = get_offset(second + 1) + end_shift
    key_parts = (
        get_substring(lit(0), first_start),
        get_substring(first_end, second_start),
        get_substring(second_end, length("rest")),
    )
    remainder = concat(
        get_substring(first_start, first_end), get_substring(second_start, second_end)
    )
    return (
        bucketed_df.withColumn(
            "first", explode(sequence(lit(0), lit(_NUM_SEGMENTS - 2)))
        )
        .withColumn("second", explode(sequence(first + 1, lit(_NUM_SEGMENTS - 1))))
        .withColumn("first_growth", explode(length_deltas))
        .withColumn("second_growth", explode(length_deltas))
        .filter(
            (target_length >= 0)
            & (first_start <= first_end)
            & (second_start <= second_end)
        )
        .withColumns(
            {
                "bucket": xxhash64("bucket", target_length, first, second, *key_parts),
                "rest": remainder,
            }
        )
        .select(bucketed_df.columns)
    )


def _filter_shared_buckets(bucketed_df: DataFrame) -> DataFrame:
    """Return the buckets that contain both probes and targets, flagging those to split further."""
    is_probe = col("is_probe")
    sizes_df = bucketed_df.groupBy("bucket").agg(
        least(count_if(is_probe), count_if(~is_probe)).alias("smaller_side"),
        F.max(when(~is_probe, length("rest"))).alias("open_characters"),
    )
    is_oversized = (col("smaller_side") > SMALL_BUCKET) & (
        col("open_characters") > MAX_EDITS
    )
    return sizes_df.filter("smaller_side > 0").select(
        "bucket", is_oversized.alias("is_crowded")
    )


def _match_within_buckets(bucketed_df: DataFrame, scope: str) -> DataFrame:
    """Return the probe-target pairs in each bucket whose `rest` values are within `MAX_EDITS`."""
    is_probe = col("is_probe")
    columns = ("bucket", scope, "text", "rest")
    probes_df = (
        bucketed_df.filter(is_probe)
        .select(*columns)
        .toDF("bucket", scope, "probe", "own")
    )
    targets_df = (
        bucketed_df.filter(~is_probe)
        .select(*columns)
        .toDF("bucket", scope, "target", "other")
    )
    matched_df = probes_df.join(targets_df, ["bucket", scope]).filter(
        _bounded_edit_distance("own", "other") >= 0
    )
    return matched_df.select(scope, "probe", "target")


def _bounded_edit_distance(one: str, other: str) -> Column:
    """Return the Levenshtein distance between two columns, or -1 if it exceeds `MAX_EDITS`."""
    return levenshtein(one, other, MAX_EDITS)
