"""Forecast daily sales as each store-SKU's level multiplied by the store's weekly seasonality.

Orders currently use a simple average, which ignores day-of-week effects. This model estimates
seasonality across all items in a store, and the level as an exponentially weighted average of
seasonally adjusted sales. The decay rate is tuned on a holdout: each candidate half-life forecasts
the last observed week from the preceding weeks, and the one with the lowest error is selected.
Everything is an aggregation, so fitting takes a few passes over the history and no per-series loop.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    weekday,
    when,
)

from shelfcover.functions.numbers import coalesce_zero, remove_float_noise
from shelfcover.models.silver import ADC_SPANS
from shelfcover.operators.merge import null_safe_join
from shelfcover.schema import POSITION_KEY, STORE_SKU
from shelfcover.sources.storage import materialize

HORIZON_DAYS = 7
HALF_LIVES = (2, 4, 8, 16, 32, 64)

# A store-SKU is forecast only if it has at least MIN_ROWS rows in the RECENT_DAYS before the start.
MIN_ROWS, RECENT_DAYS = 7, 28

# Cap daily sales at this multiple of the series mean, so a single spike can't inflate the level.
_OUTLIER_CAP_FACTOR = 5.0

# Smooth each weekday with a prior of this many average days, so new stores have flat seasonality.
_PRIOR_DAYS = 3


def forecast_sales(positions: DataFrame, start: date) -> DataFrame:
    """Return `forecast_qty` and a simple-average `baseline_qty` for the week beginning on `start`.

    Expects positions filtered by `filter_complete_keys`. Only rows before `start` are used.
    """
    observed = positions.filter(
        (col("business_date") < start) & col("sales_qty").isNotNull()
    )
    history = materialize(_build_daily_features(observed, start))
    with_seasonality = null_safe_join(
        history.filter("is_active"),
        _compute_weekly_seasonality(history),
        ["store_name"],
    )
    levels = materialize(_fit_levels(with_seasonality))

    errors = levels.agg(
        *[coalesce_zero(F.sum(f"error_{days}")) for days in HALF_LIVES]
    ).first()
    # Break ties in favour of the longest half-life, which is the most conservative choice.
    _, best_half_life = min(
        zip(errors, HALF_LIVES, strict=True), key=lambda pair: (pair[0], -pair[1])
    )

    forecast_dates = sequence(lit(start), lit(start + timedelta(HORIZON_DAYS - 1)))
    return levels.withColumn("business_date", explode(forecast_dates)).select(
        *POSITION_KEY,
        remove_float_noise(col(f"level_{best_half_life}") * _weekday_factor()).alias(
            "forecast_qty"
        ),
        "baseline_qty",
    )


def _build_daily_features(positions: DataFrame, start: date) -> DataFrame:
    recency_window = Window.partitionBy(*STORE_SKU).orderBy(desc("business_date"))
    series_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    age_days = datediff(lit(start), "business_date")
    sales = greatest("sales_qty", lit(0.0))
    in_baseline_window = row_number().over(recency_window) <= ADC_SPANS["adc_7_days"]
    return positions.select(
        *POSITION_KEY,
        age_days.alias("age"),
        avg(sales).over(series_window).alias("usual"),
        least(sales, avg(sales).over(series_window) * _OUTLIER_CAP_FACTOR).alias(
            "sold"
        ),
        when(in_baseline_window, col("sales_qty")).alias("averaged_sales"),
        (count_if(age_days <= RECENT_DAYS).over(series_window) >= MIN_ROWS).alias(
            "is_active"
        ),
    )


def _compute_weekly_seasonality(history: DataFrame) -> DataFrame:
    """Compute each store's weekday factors (Monday first) as sales relative to the series mean."""
    relative_sales = try_divide("sold", "usual")
    by_weekday = [
        when(weekday("business_date") == day, relative_sales) for day in range(7)
    ]
    factors = [
        (coalesce_zero(F.sum(x)) + _PRIOR_DAYS) / (count(x) + _PRIOR_DAYS)
        for x in by_weekday
    ]
    return history.groupBy("store_name").agg(array(*factors).alias("rhythm"))


def _fit_levels(history: DataFrame) -> DataFrame:
    """Compute the current level and the holdout-week error for each series and half-life."""
    age_days = col("age")
    sales = col("sold")
    factor = _weekday_factor()
    is_holdout = age_days <= HORIZON_DAYS

    def estimate_level(weight: Column) -> Column:
        return coalesce_zero(try_divide(F.sum(weight * sales), F.sum(weight * factor)))

    def compute_error(level: Column) -> Column:
        residuals = transform(
            "last_week", lambda day: level * day["factor"] - day["sold"]
        )
        return aggregate(
            residuals, lit(0.0), lambda acc, residual: acc + F.abs(residual)
        )

    levels = {}
    for days in HALF_LIVES:
        weight = F.pow(0.5, age_days / days)
        levels[f"level_{days}"] = estimate_level(weight)
        levels[f"earlier_{days}"] = estimate_level(when(~is_holdout, weight))
    holdout = collect_list(when(is_holdout, struct(factor.alias("factor"), sales)))
    return (
        history.groupBy(*STORE_SKU, "rhythm")
        .agg(
            avg("averaged_sales").alias("baseline_qty"),
            holdout.alias("last_week"),
            *[value.alias(name) for name, value in levels.items()],
        )
        .withColumns(
            {
                f"error_{days}": compute_error(col(f"earlier_{days}"))
                for days in HALF_LIVES
            }
        )
    )


def _weekday_factor() -> Column:
    return get("rhythm", weekday("business_date"))
