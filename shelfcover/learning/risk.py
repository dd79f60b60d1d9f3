"""Logistic regression model for the probability that an in-stock item stocks out within a week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    least,
    lit,
    log,
    log1p,
    nanvl,
    row_number,
    when,
)

from shelfcover.functions.numbers import coalesce_zero, remove_float_noise
from shelfcover.functions.stock import is_stockout
from shelfcover.models.bronze import series_window_by_date
from shelfcover.schema import POSITION_KEY
from shelfcover.sources.storage import materialize

HORIZON_DAYS = 7

# Added to average sales so that items with no sales have high but finite days of cover.
_MIN_SALES = 0.05

# Cap on days of cover; anything higher does not reduce the risk further.
_MAX_COVER_DAYS = 1000.0

# Pseudo-counts that give a new series a prior stockout rate.
_PRIOR_STOCKOUTS, _PRIOR_ROWS = 0.3, 7


def score_stockouts(positions: DataFrame, start: date, end: date) -> DataFrame:
    """Return `risk` and `ran_out` for each in-stock position from `start` to `end`, inclusive.

    Expects positions filtered by `filter_complete_keys`. The model trains only on positions whose
    one-week label window ends before `start`. If there are none, every risk defaults to 0.5.
    """
    business_date = col("business_date")
    history = positions.filter(business_date <= end + timedelta(HORIZON_DAYS))
    examples = materialize(build_risk_examples(history)).withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("ran_out").cast("double"),
        }
    )
    training_set = examples.filter(business_date < start - timedelta(HORIZON_DAYS))
    scoring_set = examples.filter(business_date.between(start, end))
    if training_set.isEmpty():
        return scoring_set.select(*POSITION_KEY, lit(0.5).alias("risk"), "ran_out")

    model = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4).fit(
        training_set
    )
    risk = remove_float_noise(vector_to_array(col("probability"))[1])
    return model.transform(scoring_set).select(
        *POSITION_KEY, risk.alias("risk"), "ran_out"
    )


def build_risk_examples(positions: DataFrame) -> DataFrame:
    """Build historical `features` and a forward-looking `ran_out` label per in-stock position."""
    stockout_date = when(is_stockout(), col("business_date"))
    # A series has at most one row per day, so the next HORIZON_DAYS rows cover the whole horizon.
    next_stockout = F.min(stockout_date).over(
        series_window_by_date().rowsBetween(1, HORIZON_DAYS)
    )
    stockout_in_horizon = datediff(next_stockout, "business_date") <= HORIZON_DAYS
    examples = positions.select(
        *POSITION_KEY,
        "closing_balance",
        array(*_feature_columns()).alias("features"),
        coalesce(stockout_in_horizon, lit(False)).alias("ran_out"),
    )
    return examples.filter(col("closing_balance") > 0).drop("closing_balance")


def _feature_columns() -> list[Column]:
    """Build features: cover, activity rate, their interaction, stockout rate and sales trend."""
    window_7 = series_window_by_date().rowsBetween(-6, 0)
    window_28 = series_window_by_date().rowsBetween(-27, 0)
    cumulative_window = series_window_by_date().rowsBetween(
        Window.unboundedPreceding, 0
    )
    sales = when(col("sales_qty") >= 0, col("sales_qty"))
    avg_sales_7, avg_sales_28 = (
        coalesce_zero(avg(sales).over(w)) + _MIN_SALES for w in (window_7, window_28)
    )

    row_count = row_number().over(series_window_by_date())
    days_spanned = datediff("business_date", F.min("business_date").over(window_28)) + 1
    rows_per_day = least(row_count, lit(28)) / days_spanned
    cover = least(col("closing_balance") / avg_sales_28, lit(_MAX_COVER_DAYS))
    weeks_of_cover = cover / (rows_per_day * HORIZON_DAYS)
    stockout_count = count_if(is_stockout()).over(cumulative_window)
    return [
        log1p(cover),
        log(rows_per_day),
        1 / (1 + weeks_of_cover**2),
        log((stockout_count + _PRIOR_STOCKOUTS) / (row_count + _PRIOR_ROWS)),
        nanvl(avg_sales_7 / (avg_sales_7 + avg_sales_28), lit(0.5)),
    ]
