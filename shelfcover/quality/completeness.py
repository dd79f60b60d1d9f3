"""Completeness audits: row count reconciliation across layers and gaps in store reporting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, expr, lag, lit, trunc

from shelfcover.functions.dates import date_from_key, month_start
from shelfcover.models.bronze import parse_keys
from shelfcover.models.masters import MASTER_COLUMNS, Masters
from shelfcover.models.silver import (
    ADC_SPANS,
    EXCLUDED_STORE_NAMES,
    SERIES_KEY,
    filter_valid_stores,
    drop_null_stores,
)
from shelfcover.models.warehouse import Warehouse
from shelfcover.operators.merge import null_safe_join, split_by_bloom_filter, union_all
from shelfcover.operators.ordered import with_preceding_aggregates
from shelfcover.schema import POSITION_KEY
from shelfcover.session import small_tasks
from shelfcover.sources.storage import materialize

_RECONCILED_TABLES = (
    "bronze",
    "silver_resolved",
    "silver_main",
    "fact_item_balance",
    "inventory_summary",
)
_EXPECTED_ROW_COUNTS = {
    "bronze_rows": "raw_rows - superseded_rows",
    "resolved_rows": "bronze_rows - storeless_rows + multiplied_rows",
    "main_rows": "resolved_rows - non_store_rows - repeated_rows",
    "fact_rows": "main_rows",
    "mart_rows": "main_rows - expired_rows",
}


def reconcile_row_counts(
    raw_df: DataFrame, masters: Masters, warehouse: Warehouse, horizon_start: date
) -> DataFrame:
    """Return each table's row count by month of business date, with differences split by cause.

    Each cause is counted from the input of its step, never as a difference between two tables.
    `unexplained_rows` sums the absolute differences between actual and expected counts, so a row
    missing from an intermediate table counts in both the step that writes it and those that read it.
    """
    bronze_df, resolved_df, main_df, fact_df, mart_df = map(
        warehouse.read, _RECONCILED_TABLES
    )
    business_date = col("business_date")
    store_name = col("store_name")
    row_count = col("count")
    is_non_store = store_name.isin(list(EXCLUDED_STORE_NAMES))
    monthly_df = drop_null_stores(bronze_df).withColumn(
        "business_date", trunc(business_date, "month")
    )
    series_df = monthly_df.groupBy(business_date, *SERIES_KEY).count()
    fan_out_df = (
        masters.attach(series_df)
        .groupBy(series_df.columns)
        .agg(count("*").alias("matches"))
    )
    # Duplicate rows must share a position key, so the key alone is enough to find candidates.
    duplicate_keys_df = resolved_df.groupBy(*POSITION_KEY).count().filter(row_count > 1)
    candidates_df, _ = split_by_bloom_filter(
        resolved_df.filter(~is_non_store), duplicate_keys_df, POSITION_KEY
    )
    duplicate_groups = candidates_df.groupBy(*POSITION_KEY, *ADC_SPANS, *MASTER_COLUMNS)
    metrics = {
        "raw_rows": (parse_keys(raw_df), 1),
        "superseded_rows": (
            parse_keys(raw_df).groupBy(*POSITION_KEY).count(),
            row_count - 1,
        ),
        "bronze_rows": (bronze_df, 1),
        "storeless_rows": (bronze_df.filter(store_name.isNull()), 1),
        "multiplied_rows": (fan_out_df, row_count * (col("matches") - 1)),
        "resolved_rows": (resolved_df, 1),
        "non_store_rows": (resolved_df.filter(is_non_store), 1),
        "repeated_rows": (duplicate_groups.count(), row_count - 1),
        "main_rows": (main_df, 1),
        "fact_rows": (
            fact_df.withColumn("business_date", date_from_key("date_key")),
            1,
        ),
        "expired_rows": (
            main_df.filter(business_date.isNull() | (business_date < horizon_start)),
            1,
        ),
        "mart_rows": (mart_df, 1),
    }
    counts_df = union_all(
        df.select(month_start(), lit(weight).alias(name))
        for name, (df, weight) in metrics.items()
    )
    totals_df = counts_df.groupBy("month_start").agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    discrepancies = [
        F.abs(col(name) - expr(expected))
        for name, expected in _EXPECTED_ROW_COUNTS.items()
    ]
    with small_tasks(raw_df.sparkSession, raw_df.count()):
        return materialize(
            totals_df.fillna(0).withColumn("unexplained_rows", sum(discrepancies))
        )


def find_reporting_gaps(raw_df: DataFrame) -> DataFrame:
    """Return the gaps between a store's reported dates during which other stores did report.

    The extract's quality gate tolerates some failed requests, and each one leaves such a gap. Days
    on which the whole chain was closed don't count.
    """
    business_date = col("business_date")
    store_days_df = materialize(
        filter_valid_stores(parse_keys(raw_df))
        .filter(business_date.isNotNull())
        .select("store_name", business_date)
        .distinct()
    )
    day_index_agg = {"day_no": (F.sum, lit(1))}
    trading_days_df = with_preceding_aggregates(
        store_days_df.select(business_date).distinct(),
        [],
        [business_date],
        day_index_agg,
    )

    # There is one row per store and day, so the number of days bounds each window partition.
    window = Window.partitionBy("store_name").orderBy(business_date)
    gaps_df = null_safe_join(
        store_days_df, trading_days_df.fillna(0), ["business_date"]
    ).select(
        "store_name",
        date_add(lag(business_date).over(window), 1).alias("start_date"),
        date_sub(business_date, 1).alias("end_date"),
        (col("day_no") - lag("day_no").over(window) - 1).alias("missed_days"),
    )
    return gaps_df.filter(col("missed_days") > 0)
