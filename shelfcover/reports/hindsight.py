"""Point-in-time recommendations as of each position's first load, before later corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    lead,
    lit,
    nvl,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfcover.models.bronze import (
    deduplicate_positions_clustered,
    parse_keys,
    parse_measures,
)
from shelfcover.models.masters import Masters
from shelfcover.models.silver import (
    ADC_SPANS,
    SERIES_KEY,
    SERIES_ORDER,
    estimate_max_series_rows,
    filter_valid_stores,
    with_consumption,
)
from shelfcover.operators.merge import null_safe_join, split_by_bloom_filter, union_all
from shelfcover.operators.ordered import with_preceding_aggregates
from shelfcover.operators.ranking import nulls_last
from shelfcover.operators.sizing import fits_one_task
from shelfcover.policy import DEFAULT_POLICY, Policy
from shelfcover.reports.replenishment import assess_positions
from shelfcover.schema import POSITION_KEY, STORE_SKU
from shelfcover.session import small_tasks
from shelfcover.sources.storage import ScratchSpace, materialize

_RECOMMENDATION_COLUMNS = ("cover_days", "suggested_indent", "stock_health")
_ADC_SPAN = ADC_SPANS["adc_7_days"]

# Number of versions per block when searching a series backwards.
_BLOCK_SIZE = 16

# Number of versions scanned by the initial window, before falling back to the block search.
_LOOKBACK_ROWS = 3 * _BLOCK_SIZE


def compare_initial_and_latest_recommendations(
    raw: DataFrame, regions: Masters, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each position's cover, suggested order and band at first load with the latest values.

    Point-in-time values use only rows ingested up to that time. This applies to the position itself
    and to the preceding rows in its moving average, with the item names they had at that time.
    """
    with small_tasks(raw.sparkSession, raw.count()), ScratchSpace(
        raw.sparkSession
    ) as scratch:
        return materialize(
            _compare_recommendations(
                scratch.store(build_position_versions(raw)), regions, policy
            )
        )


def _compare_recommendations(
    versions: DataFrame, regions: Masters, policy: Policy
) -> DataFrame:
    max_series_rows = estimate_max_series_rows(versions)
    current = with_consumption(
        versions.filter(col("known_until").isNull()), max_series_rows
    )
    latest = assess_positions(current, regions, policy).select(
        *POSITION_KEY, *_RECOMMENDATION_COLUMNS
    )
    initial = assess_positions(
        _with_initial_average(versions, max_series_rows), regions, policy
    ).select(
        *POSITION_KEY,
        col("ingested_at").alias("first_ingested_at"),
        *[col(name).alias(f"first_{name}") for name in _RECOMMENDATION_COLUMNS],
    )
    has_changed = ~col("first_stock_health").eqNullSafe(col("stock_health"))
    return initial.join(latest, list(POSITION_KEY)).withColumn(
        "health_changed", has_changed
    )


def build_position_versions(raw: DataFrame) -> DataFrame:
    """Build position versions, each valid from `ingested_at` to `known_until` (null if current).

    Undated positions are dropped: they sort last in their series, so they never affect the moving
    average of a dated position.
    """
    dated = filter_valid_stores(parse_keys(raw)).dropna(subset="business_date")
    deduplicated = deduplicate_positions_clustered(dated, "ingested_at").withColumn(
        "run", xxhash64(*STORE_SKU)
    )
    ingestion_window = Window.partitionBy("run", *POSITION_KEY).orderBy("ingested_at")
    load_date = coalesce("load_dt", lit(date.max))
    versions = deduplicated.withColumn(
        "wins", load_date == F.max(load_date).over(ingestion_window)
    ).filter("wins")
    return parse_measures(
        versions.select(
            *POSITION_KEY,
            "item_name",
            "closing_balance",
            "sales_qty",
            "ingested_at",
            lead("ingested_at").over(ingestion_window).alias("known_until"),
            (row_number().over(ingestion_window) == 1).alias("is_first"),
        )
    )


def _with_initial_average(versions: DataFrame, max_series_rows: int) -> DataFrame:
    """Return each position's first version with its moving average as of its ingestion time.

    If every series fits in one task, a lookback window resolves nearly all rows. Unresolved rows
    search backwards by block, widening the range eightfold per iteration, which avoids a full
    self-join of any series.
    """
    base_columns = (
        *POSITION_KEY,
        "item_name",
        "closing_balance",
        "ingested_at",
        "place",
    )
    sort_order = nulls_last([*SERIES_ORDER, "ingested_at"])
    block = col("block")
    as_of_time = col("ingested_at")

    def is_eligible(version: Column) -> Column:
        was_current = (version.ingested_at <= as_of_time) & nvl(
            version.known_until > as_of_time, lit(True)
        )
        return was_current & (version.place <= col("place"))

    def take_latest(matches: Column) -> Column:
        return F.slice(sort_array(matches, asc=False), 1, _ADC_SPAN)

    def compute_adc(matches: Column) -> Column:
        sales = array_compact(reverse(matches["sales_qty"]))
        total = aggregate(sales, lit(0.0), lambda acc, x: acc + x)
        return try_divide(total, size(sales)).alias("adc_7_days")

    with ScratchSpace(versions.sparkSession) as scratch:
        row_index_agg = {"place": (F.sum, lit(1))}
        indexed = with_preceding_aggregates(
            versions, SERIES_KEY, sort_order, row_index_agg, max_series_rows
        )
        indexed = indexed.fillna({"place": 0}).withColumn(
            "block", floor(col("place") / _BLOCK_SIZE)
        )
        version = struct("place", "ingested_at", "known_until", "sales_qty")
        scanned_rows, candidates, lookback_blocks = 1, array(version), 2
        if fits_one_task(versions, max_series_rows):
            window = (
                Window.partitionBy(*SERIES_KEY)
                .orderBy(*sort_order)
                .rowsBetween(1 - _LOOKBACK_ROWS, 0)
            )
            scanned_rows, candidates, lookback_blocks = (
                _LOOKBACK_ROWS,
                collect_list(version).over(window),
                8,
            )
        initial_matches = when(
            col("is_first"), take_latest(F.filter("found", is_eligible))
        )
        indexed = indexed.withColumn("found", candidates).withColumn(
            "found", initial_matches
        )
        is_resolved = (size("found") == _ADC_SPAN) | (col("place") < scanned_rows)
        indexed = indexed.select(
            "*", is_resolved.alias("is_answered"), compute_adc(col("found"))
        )
        indexed = scratch.store(indexed.drop("found"))

        first_versions = indexed.filter("is_first")
        resolved_dfs = [
            first_versions.filter("is_answered").select(*base_columns, "adc_7_days")
        ]
        unresolved = first_versions.filter(~col("is_answered")).select(
            *base_columns, "block"
        )
        candidate_series, _ = split_by_bloom_filter(indexed, unresolved, SERIES_KEY)
        blocks = candidate_series.groupBy(*SERIES_KEY, "block").agg(
            collect_list(version).alias("versions")
        )
        while not unresolved.isEmpty():
            target_block = explode(
                sequence(greatest(block - lookback_blocks + 1, lit(0)), block)
            )
            block_lookups = unresolved.select(
                *base_columns, target_block.alias("block")
            )
            matches = take_latest(F.filter("versions", is_eligible)).alias("found")
            joined = null_safe_join(block_lookups, blocks, [*SERIES_KEY, "block"])
            block_matches = joined.select(
                *base_columns, (block - 1).alias("block"), matches
            )
            search_state = scratch.store(
                union_all([block_matches, unresolved])
                .groupBy(*base_columns)
                .agg(
                    F.min(block).alias("block"),
                    take_latest(flatten(collect_list("found"))).alias("found"),
                )
            )
            is_done = (size("found") == _ADC_SPAN) | (block < 0)
            resolved_dfs.append(
                search_state.filter(is_done).select(
                    *base_columns, compute_adc(col("found"))
                )
            )
            unresolved, lookback_blocks = (
                search_state.filter(~is_done),
                lookback_blocks * 8,
            )

        return materialize(union_all(resolved_dfs))
