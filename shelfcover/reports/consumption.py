"""Consumption rates and the accuracy of the moving averages used for ordering.

All functions expect positions from `filter_complete_keys`, so window partition sizes are bounded
by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    median,
    sequence,
    sqrt,
    try_divide,
    when,
)

from shelfcover.functions.dates import month_start
from shelfcover.functions.numbers import coalesce_zero
from shelfcover.functions.stock import is_stockout
from shelfcover.models.bronze import series_window_by_date
from shelfcover.models.silver import ADC_SPANS
from shelfcover.schema import POSITION_KEY, STORE_SKU


def compute_calendar_consumption(positions: DataFrame) -> DataFrame:
    """Fill date gaps in each series and compute moving averages, with zero sales on missing days."""
    business_date = col("business_date")
    fill_end_date = coalesce(
        date_sub(lead(business_date).over(series_window_by_date()), 1), business_date
    )
    cumulative_window = series_window_by_date().rowsBetween(
        Window.unboundedPreceding, 0
    )
    reported = positions.select(
        *POSITION_KEY,
        "sales_qty",
        last("closing_balance", ignorenulls=True)
        .over(cumulative_window)
        .alias("closing_balance"),
        datediff(fill_end_date, business_date).alias("silent_days"),
    )
    is_observed = col("offset") == 0
    gap_filled = reported.withColumn(
        "offset", explode(sequence(lit(0), "silent_days"))
    ).select(
        date_add(business_date, "offset").alias("business_date"),
        *STORE_SKU,
        is_observed.alias("observed"),
        coalesce_zero(when(is_observed, col("sales_qty"))).alias("sales_qty"),
        "closing_balance",
    )
    return gap_filled.withColumns(
        {
            f"calendar_adc_{span}": avg("sales_qty").over(
                series_window_by_date().rowsBetween(1 - span, 0)
            )
            for span in ADC_SPANS.values()
        }
    )


def backtest_averages(consumption: DataFrame) -> DataFrame:
    """Compute one-step-ahead forecast MAE and RMSE for each moving average, by month and category."""
    errors = {
        f"error_{span}": lag(adc_column).over(series_window_by_date())
        - col("sales_qty")
        for adc_column, span in ADC_SPANS.items()
    }
    span_errors = list(zip(ADC_SPANS.values(), map(col, errors), strict=True))
    return (
        consumption.withColumns(errors)
        .dropna(subset=list(errors))
        .groupBy(month_start(), "category")
        .agg(
            count("*").alias("pair_count"),
            *[avg(F.abs(error)).alias(f"mae_{span}") for span, error in span_errors],
            *[
                sqrt(avg(error * error)).alias(f"rmse_{span}")
                for span, error in span_errors
            ],
        )
    )


def find_sales_outliers(
    positions: DataFrame, min_rows: int = 14, max_score: float = 6.0
) -> DataFrame:
    """Return days with sales more than `max_score` median absolute deviations from the series median.

    Unlike the mean and standard deviation, these statistics are robust to outliers.
    """
    series_window = Window.partitionBy(*STORE_SKU)
    deviation = col("sales_qty") - col("median_sales")
    return (
        positions.select(*POSITION_KEY, "sales_qty")
        .withColumns(
            {
                "median_sales": median("sales_qty").over(series_window),
                "known_days": count("sales_qty").over(series_window),
            }
        )
        .filter(col("known_days") >= min_rows)
        .withColumn("median_deviation", median(F.abs(deviation)).over(series_window))
        .withColumn("score", try_divide(deviation, "median_deviation"))
        .filter(F.abs("score") > max_score)
        .drop("known_days")
    )


def estimate_lost_sales(positions: DataFrame, lookback_rows: int = 28) -> DataFrame:
    """Estimate sales lost to stockouts per month, store and SKU.

    The baseline is the mean sales of the in-stock days in the preceding `lookback_rows` rows.
    A stockout day with no baseline, or with sales above it, is counted but adds no lost sales.
    """
    in_stock_sales = when(~is_stockout(), col("sales_qty"))
    baseline_sales = avg(in_stock_sales).over(
        series_window_by_date().rowsBetween(-lookback_rows, -1)
    )
    return (
        positions.withColumn(
            "lost", greatest(baseline_sales - col("sales_qty"), lit(0.0))
        )
        .filter(is_stockout())
        .groupBy(month_start(), *STORE_SKU)
        .agg(
            count("*").alias("stockout_days"),
            coalesce_zero(F.sum("sales_qty")).alias("sold_qty"),
            F.sum("lost").alias("lost_qty"),
        )
    )
