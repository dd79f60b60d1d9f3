"""Model predictions and actual outcomes, exposed as queries over a directory of source tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcover.learning.demand import HORIZON_DAYS, forecast_sales
from shelfcover.learning.risk import score_stockouts
from shelfcover.learning.segments import segment_profiles, weekly_profiles
from shelfcover.models.views import Views
from shelfcover.operators.merge import null_safe_join
from shelfcover.schema import POSITION_KEY
from shelfcover.snapshot import FORECAST_START, RISK_START


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return one week of forecast, baseline and actual daily sales per store and SKU."""
    positions = Views(spark, data_dir).positions
    in_horizon = col("business_date").between(
        start, start + timedelta(HORIZON_DAYS - 1)
    )
    actuals = positions.filter(in_horizon).select(
        *POSITION_KEY, col("sales_qty").alias("actual_qty")
    )
    return null_safe_join(
        forecast_sales(positions, start), actuals, POSITION_KEY, "left"
    )


def stockout_risk(
    spark: SparkSession, data_dir: str, start: date = RISK_START, days: int = 7
) -> DataFrame:
    """Return the stockout probability and outcome for each in-stock position in the date range."""
    return score_stockouts(
        Views(spark, data_dir).positions, start, start + timedelta(days - 1)
    )


def store_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Cluster stores by weekly sales seasonality, for planning order days and policy classes."""
    return segment_profiles(weekly_profiles(Views(spark, data_dir).bronze), segments)
