"""Chain-wide summaries that stay small regardless of the number of stores and items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
)

from shelfcover.functions.dates import month_start
from shelfcover.functions.stock import is_stockout
from shelfcover.schema import STORE_SKU
from shelfcover.sources.storage import materialize

PERCENTILES = (10, 50, 90, 99)

# 2**14 HyperLogLog registers give a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def estimate_cover_quantiles(
    assessed: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the `PERCENTILES` of days of cover per month and region, within `rank_error`."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx("cover_days", fractions, round(1 / rank_error))
    return (
        assessed.filter(col("cover_days").isNotNull())
        .groupBy(month_start(), "store_region")
        .agg(
            count("*").alias("position_count"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            ],
        )
    )


def estimate_trailing_active_counts(
    positions: DataFrame, window_days: int = 28
) -> DataFrame:
    """Estimate distinct stores, SKUs and store-SKU pairs with sales in the trailing `window_days`.

    Returns one row per day with sales. Positions are aggregated into daily HyperLogLog sketches,
    and only the sketches are merged across each window.
    """
    metric_keys = {
        "active_stores": ("store_name",),
        "active_skus": ("sku",),
        "active_pairs": STORE_SKU,
    }
    sketches = [
        hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS).alias(name)
        for name, columns in metric_keys.items()
    ]
    return (
        positions.filter(col("sales_qty") > 0)
        .groupBy("business_date")
        .agg(count("*").alias("rows"), *sketches)
        .withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("business_date", "age").alias("business_date"))
        .agg(
            F.min("age").alias("youngest"),
            F.sum("rows").alias("selling_rows"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_keys
            ],
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def find_frequent_stockouts(
    positions: DataFrame, min_percent: float = 0.5
) -> DataFrame:
    """Return the SKUs that account for at least `min_percent` of all stockout days.

    The counts are exact. Spark keeps one counter per SKU and task, and a sketch would save little.
    """
    counts = materialize(
        positions.filter(is_stockout())
        .groupBy("sku")
        .agg(count("*").alias("stockout_days"))
    )
    total_stockouts = counts.agg(F.sum("stockout_days")).first()[0] or 0
    frequent_skus = counts.filter(
        col("stockout_days") * 100 >= total_stockouts * min_percent
    )
    return frequent_skus.withColumn(
        "total_stockouts", lit(total_stockouts).cast("long")
    )
