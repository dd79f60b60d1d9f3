"""Bronze layer: leniently parse raw strings and deduplicate positions by precedence."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_first, lit

from shelfcover.functions.dates import parse_date
from shelfcover.functions.numbers import parse_number, parse_sku
from shelfcover.operators.dealing import (
    first_per_key_partitioned,
    first_per_key_clustered,
)
from shelfcover.operators.merge import null_safe_join, split_by_bloom_filter
from shelfcover.operators.ranking import first_per_key
from shelfcover.schema import (
    LINEAGE_COLUMNS,
    MEASURES,
    ORIGIN_COLUMNS,
    POSITION_COLUMNS,
    POSITION_KEY,
    STORE_SKU,
    typed_schema,
)

BRONZE_COLUMNS = (*POSITION_COLUMNS, *LINEAGE_COLUMNS)
BRONZE_SCHEMA = typed_schema(*BRONZE_COLUMNS)

# Columns used to rank duplicate records of a position.
PRECEDENCE_COLUMNS = (
    "load_dt",
    "ingested_at",
    "is_complete",
    "store_code",
    *ORIGIN_COLUMNS,
)

# Some writers omit the last measure, so its presence marks a complete row.
COMPLETENESS_MARKER_COLUMN = "house_consumed_cost"

# Covers the extract's rolling window plus a late-arriving file.
LOOKBACK_DAYS = 8


@cache
def typed_columns() -> dict[str, Column]:
    """Return the parse expression for each typed bronze column. Invalid values become null."""
    return {
        "business_date": parse_date(col("business_date")),
        "sku": parse_sku(col("sku")),
        **{name: parse_number(col(name)) for name in MEASURES},
    }


def parse_keys(raw_df: DataFrame) -> DataFrame:
    """Parse the key columns and add missing `PRECEDENCE_COLUMNS`. Measures remain strings."""
    return raw_df.withColumns(
        {
            **{name: typed_columns()[name] for name in ("business_date", "sku")},
            "is_complete": col(COMPLETENESS_MARKER_COLUMN).isNotNull(),
            **{
                c: lit(None).cast("long")
                for c in ORIGIN_COLUMNS
                if c not in raw_df.columns
            },
        }
    )


def parse_measures(df: DataFrame) -> DataFrame:
    """Parse any measure columns present in `df` as doubles."""
    return df.withColumns({c: typed_columns()[c] for c in df.columns if c in MEASURES})


def precedence_order() -> list[Column]:
    """Return the sort order for duplicate positions, highest precedence first.

    Undated files are manual corrections and rank highest, followed by the latest file, its latest
    ingestion, and complete rows. The remaining columns only break ties deterministically.
    """
    return [
        desc_nulls_first("load_dt"),
        desc_nulls_first("ingested_at"),
        desc("is_complete"),
        *[asc_nulls_last(name) for name in ("store_code", *ORIGIN_COLUMNS)],
    ]


def deduplicate_positions(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the highest-precedence row per parsed position key and any `extra_keys`."""
    return first_per_key(df, (*POSITION_KEY, *extra_keys), precedence_order())


def deduplicate_positions_clustered(
    df: DataFrame, *extra_keys: str, label: Column | None = None
) -> DataFrame:
    """Deduplicate positions and cluster them by store and SKU.

    If a date-derived `label` is given, the result is ready to be written partitioned by it.
    """
    return first_per_key_clustered(
        df, (*POSITION_KEY, *extra_keys), precedence_order(), STORE_SKU, label
    )


def deduplicate_positions_partitioned(
    df: DataFrame, partition_col: str, num_partitions: int
) -> DataFrame:
    """Deduplicate positions, leaving the result partitioned by store and `partition_col`.

    All duplicates of a position must have the same `partition_col` value.
    """
    return first_per_key_partitioned(
        df, POSITION_KEY, precedence_order(), STORE_SKU, partition_col, num_partitions
    )


def build_bronze_clustered(raw_df: DataFrame, label: Column | None = None) -> DataFrame:
    """Build the same rows as `build_bronze`, optimized for queries that read most columns.

    Measures are parsed first because numbers take half the space in sorts and shuffles. See
    `deduplicate_positions_clustered` for the output layout.
    """
    return deduplicate_positions_clustered(
        parse_measures(parse_keys(raw_df)), label=label
    ).select(*BRONZE_COLUMNS)


def build_bronze(raw_df: DataFrame, keys_df: DataFrame | None = None) -> DataFrame:
    """Build one typed row per date, store name and SKU, limited to the keys in `keys_df` if given.

    Measures are parsed after deduplication to avoid parsing superseded records.
    """
    keyed_df = parse_keys(raw_df)
    if keys_df is not None:
        keyed_df, _ = split_by_bloom_filter(keyed_df, keys_df, POSITION_KEY)
        keyed_df = null_safe_join(
            keyed_df, keys_df.select(*POSITION_KEY), POSITION_KEY, "left_semi"
        )
    return parse_measures(deduplicate_positions(keyed_df)).select(*BRONZE_COLUMNS)


def filter_lookback_window(
    raw_df: DataFrame, watermark: date | None, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep rows from files dated at most `days` before `watermark`, or all rows if it is None.

    The watermark is the latest file date. The cutoff is a literal, which enables partition and
    row group pruning.
    """
    return (
        raw_df
        if watermark is None
        else raw_df.filter(col("load_dt") >= watermark - timedelta(days))
    )


def filter_complete_keys(positions_df: DataFrame) -> DataFrame:
    """Keep positions with a non-null date, store and SKU.

    Each store and SKU then has at most one row per day, so the date range bounds its series length
    and a window over it is safe regardless of data skew.
    """
    return positions_df.dropna(subset=POSITION_KEY)


def series_window_by_date() -> WindowSpec:
    """Return a window per store and SKU, oldest first, for use after `filter_complete_keys`."""
    return Window.partitionBy(*STORE_SKU).orderBy("business_date")
