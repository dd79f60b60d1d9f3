"""Silver layer: add master attributes, average daily consumption (ADC), clean names and keys."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, xxhash64

from shelfcover.concurrency import run_concurrently
from shelfcover.functions.dates import date_key
from shelfcover.functions.text import clean_item_name, product_name, surrogate_key
from shelfcover.models.bronze import (
    BRONZE_COLUMNS,
    deduplicate_positions_partitioned,
    deduplicate_positions_clustered,
    build_bronze_clustered,
    parse_keys,
    parse_measures,
)
from shelfcover.models.masters import MASTER_COLUMNS, Masters
from shelfcover.operators.dealing import (
    collect_skewed_groups,
    skew_aware_partition_key,
    estimate_num_partitions,
)
from shelfcover.operators.sizing import (
    fits_one_task,
    estimate_max_group_rows,
    task_rows,
)
from shelfcover.operators.trailing import SeriesSpec, with_trailing_means
from shelfcover.schema import LINEAGE_COLUMNS, POSITION_COLUMNS

# Rolling averages cover the last N observations per store and item name, not calendar days.
SERIES_KEY = ("store_name", "item_name")
SERIES_ORDER = ("business_date", "sku")
ADC_SPANS = {"adc_7_days": 7, "adc_28_days": 28}

# Derived from `SERIES_KEY`. Windows that also partition by it reuse the `resolve_positions` shuffle.
_STORE_PARTITION_COLUMN = "_store_part"

# Invalid store names: two spreadsheet artefacts and both spellings of a closed outlet.
EXCLUDED_STORE_NAMES = ("Loading...", "#REF!", "Retired Store", "Retired Store\n")

KEY_COLUMNS = ("date_key", "store_key", "product_key")
RESOLVED_COLUMNS = (*POSITION_COLUMNS, *ADC_SPANS, *MASTER_COLUMNS, *LINEAGE_COLUMNS)
MAIN_COLUMNS = (
    *POSITION_COLUMNS,
    *ADC_SPANS,
    "store_region",
    "criticality",
    "frozen_ambient",
    "case_size",
    "frozen_capacity_in_ltr_for_one_unit",
    "available_space_in_ltr",
    "outlet_type",
    "field_coach",
    "area_coach",
    "state_name",
    "city",
    "last_indent_date",
    "indent_cycle",
    *KEY_COLUMNS,
)


@dataclass(frozen=True)
class _PartitioningStats:
    """Statistics used to partition positions for the rolling averages.

    Attributes:
        series_bound: upper bound on the row count of any series.
        joined_bound: the same bound after joining the master sheets.
    """

    series_bound: int
    joined_bound: int
    large_stores: list[int]
    tasks: int


def estimate_max_series_rows(positions_df: DataFrame) -> int:
    """Return an upper bound on the row count per store and item name.

    Many SKUs can share a name, so the date range doesn't bound the length of these series.
    """
    return estimate_max_group_rows(drop_null_stores(positions_df), SERIES_KEY)


def drop_null_stores(positions_df: DataFrame) -> DataFrame:
    """Drop positions with a null store name. Empty strings are kept."""
    return positions_df.filter(col("store_name").isNotNull())


def filter_valid_stores(
    positions_df: DataFrame, excluded_names: Collection[str] = EXCLUDED_STORE_NAMES
) -> DataFrame:
    """Drop positions whose store name is null or exactly matches one of `excluded_names`."""
    return drop_null_stores(positions_df).filter(
        ~col("store_name").isin(list(excluded_names))
    )


def normalize_product_names(df: DataFrame) -> DataFrame:
    """Normalize `item_name` so that all spellings of a product share one name."""
    return df.withColumn("item_name", product_name("item_name"))


def with_consumption(
    positions_df: DataFrame,
    max_series_rows: int | None = None,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Drop null stores and add the `ADC_SPANS` rolling averages of `sales_qty`.

    Args:
        max_series_rows: upper bound on the row count of any series; computed if not given.
        tiebreakers: columns that order rows with the same date and SKU.
    """
    if max_series_rows is None:
        max_series_rows = estimate_max_series_rows(positions_df)
    series = SeriesSpec(_series_key(positions_df), SERIES_ORDER, tiebreakers)
    return with_trailing_means(
        drop_null_stores(positions_df), series, "sales_qty", ADC_SPANS, max_series_rows
    )


def resolve_positions(
    bronze_df: DataFrame, masters: Masters, superset: DataFrame | None = None
) -> DataFrame:
    """Drop null stores and enrich positions with master attributes and consumption averages.

    If a sheet has duplicate join keys, each resulting row counts as a separate observation in the
    averages. The result may include one helper column in addition to `RESOLVED_COLUMNS`.

    Args:
        superset: a superset of the bronze rows that is cheaper to count, such as the raw input
            when bronze isn't materialized.
    """
    return _resolve_with_stats(
        bronze_df,
        masters,
        _measure(bronze_df if superset is None else superset, masters),
    )


def resolve_raw(raw_df: DataFrame, masters: Masters) -> DataFrame:
    """Build the `resolve_positions` output from raw rows, for queries that read most columns.

    Non-skewed stores are deduplicated and averaged with a single shuffle. Skewed stores are split
    by item name, which can differ between duplicates, so they are deduplicated first.
    """
    stats = _measure(raw_df, masters)
    if not (fits_one_task(raw_df, stats.series_bound) and masters.are_broadcast()):
        return _resolve_with_stats(build_bronze_clustered(raw_df), masters, stats)
    parsed_df = parse_measures(parse_keys(drop_null_stores(raw_df)))
    if stats.large_stores:
        is_skewed = xxhash64("store_name").isin(stats.large_stores)
        parsed_df = parsed_df.filter(~is_skewed).unionByName(
            deduplicate_positions_clustered(parsed_df.filter(is_skewed))
        )
    keyed_df = parsed_df.withColumn(
        _STORE_PARTITION_COLUMN,
        skew_aware_partition_key(SERIES_KEY, stats.large_stores),
    )
    positions_df = deduplicate_positions_partitioned(
        keyed_df, _STORE_PARTITION_COLUMN, stats.tasks
    ).select(*BRONZE_COLUMNS, _STORE_PARTITION_COLUMN)
    return with_consumption(
        masters.attach(positions_df), stats.joined_bound, masters.columns
    )


def deduplicate_resolved(resolved_df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Requires no shuffle directly after `resolve_positions`.

    Rows for the same position can differ only in master attributes and averages, so the other
    columns aren't compared.
    """
    attributes = [name for name in MASTER_COLUMNS if name in resolved_df.columns]
    series_keys = _series_key(resolved_df)
    window = Window.partitionBy(
        *series_keys, *SERIES_ORDER, *attributes, *ADC_SPANS
    ).orderBy("sku")
    return (
        resolved_df.withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def with_store_key(df: DataFrame) -> DataFrame:
    """Add the `store_key` surrogate key."""
    return df.withColumn("store_key", surrogate_key("store_name"))


def with_product_key(df: DataFrame) -> DataFrame:
    """Add the `product_key` surrogate key, then clean `item_name`.

    The key is derived from the uncleaned name, so a quoted spelling counts as a separate product.
    """
    return df.withColumns(
        {
            "product_key": surrogate_key("item_name"),
            "item_name": clean_item_name("item_name"),
        }
    )


def build_main(
    resolved_df: DataFrame, excluded_names: Collection[str] = EXCLUDED_STORE_NAMES
) -> DataFrame:
    """Build the conformed fact that feeds all gold tables: distinct resolved rows of valid stores."""
    return with_keys(
        deduplicate_resolved(filter_valid_stores(resolved_df, excluded_names))
    )


def build_main_by_date(resolved_df: DataFrame, masters: Masters) -> DataFrame:
    """Build the conformed fact from stored, date-partitioned rows resolved with `masters`.

    Exact duplicates only come from duplicate sheet rows, so other positions skip the deduplication
    shuffle. The output rows are the same as for `build_main`.
    """
    if masters.fan_out() == 1:
        return with_keys(filter_valid_stores(resolved_df))
    candidates_df, unique_df = masters.split_repeated(filter_valid_stores(resolved_df))
    if not masters.are_broadcast():
        unique_df = unique_df.hint("rebalance", "business_date")
    deduplicated_df = deduplicate_resolved(candidates_df).hint(
        "rebalance", "business_date"
    )
    return with_keys(unique_df.unionByName(deduplicated_df))


def with_keys(resolved_df: DataFrame) -> DataFrame:
    """Add the store, product and date keys and select the conformed fact's columns."""
    keyed_df = with_product_key(with_store_key(resolved_df))
    return keyed_df.withColumn("date_key", date_key("business_date")).select(
        *MAIN_COLUMNS
    )


def _resolve_with_stats(
    bronze_df: DataFrame, masters: Masters, stats: _PartitioningStats
) -> DataFrame:
    positions_df = drop_null_stores(bronze_df)

    def repartition_by_store(df: DataFrame) -> DataFrame:
        # A store's rows share its name and attributes, so they compress well even within one day.
        keyed_df = df.withColumn(
            _STORE_PARTITION_COLUMN,
            skew_aware_partition_key(SERIES_KEY, stats.large_stores),
        )
        return keyed_df.repartition(stats.tasks, "store_name", _STORE_PARTITION_COLUMN)

    if not fits_one_task(bronze_df, stats.series_bound):
        joined_df = masters.attach(positions_df)
    elif masters.are_broadcast():
        # Join after repartitioning to keep the attributes out of the shuffle for the averages.
        joined_df = masters.attach(repartition_by_store(positions_df))
    else:
        joined_df = repartition_by_store(masters.attach(positions_df))
    return with_consumption(joined_df, stats.joined_bound, masters.columns)


def _series_key(df: DataFrame) -> tuple[str, ...]:
    return (
        (*SERIES_KEY, _STORE_PARTITION_COLUMN)
        if _STORE_PARTITION_COLUMN in df.columns
        else SERIES_KEY
    )


def _measure(positions_df: DataFrame, masters: Masters) -> _PartitioningStats:
    (max_series_rows, skewed_stores), row_count, fan_out = run_concurrently(
        positions_df.sparkSession,
        lambda: _measure_series(positions_df),
        positions_df.count,
        masters.fan_out,
    )
    max_joined_rows = max_series_rows * fan_out
    if max_series_rows <= task_rows(positions_df) < max_joined_rows:
        max_joined_rows = _estimate_max_joined_rows(positions_df, masters)
    return _PartitioningStats(
        max_series_rows,
        max_joined_rows,
        skewed_stores,
        estimate_num_partitions(positions_df, row_count),
    )


def _estimate_max_joined_rows(positions_df: DataFrame, masters: Masters) -> int:
    """Return an upper bound on series length after the master joins, using per-series fan-out.

    The longest series rarely has the highest fan-out. Joining only the counts of long series avoids
    deduplicating and joining all positions again just to count them.
    """
    threshold = task_rows(positions_df) // masters.fan_out()
    long_series_df = (
        drop_null_stores(positions_df)
        .groupBy(*SERIES_KEY)
        .count()
        .filter(col("count") > threshold)
    )
    joined_sizes_df = (
        masters.attach(long_series_df)
        .groupBy(*SERIES_KEY)
        .agg(F.sum("count").alias("size"))
    )
    return max(
        joined_sizes_df.agg(F.max("size")).first()[0] or 0,
        threshold * masters.fan_out(),
    )


def _measure_series(positions_df: DataFrame) -> tuple[int, list[int]]:
    """Compute an upper bound on series length and the hashes of skewed stores in one scan."""
    store_hash = xxhash64("store_name").alias("group")
    series_hash = xxhash64(*SERIES_KEY)
    series_sizes_df = (
        drop_null_stores(positions_df)
        .groupBy(store_hash, series_hash)
        .agg(count("*").alias("size"))
    )
    store_sizes_df = series_sizes_df.groupBy("group").agg(
        F.sum("size").alias("count"), F.max("size").alias("most")
    )
    max_series_rows, skewed_stores = store_sizes_df.agg(
        F.max("most"), collect_skewed_groups(store_sizes_df)
    ).first()
    return max_series_rows or 0, skewed_stores
