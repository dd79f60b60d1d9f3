"""Stock metrics. `adc` is average daily consumption and an indent is a replenishment order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from shelfcover.functions.numbers import ceil_cents
from shelfcover.policy import Policy

CRITICAL = "Critical"
NORMAL = "Normal"
EXCESS = "Excess"


def threshold(name: str, region: Column, policy: Policy) -> Column:
    """Look up a region's `Thresholds` field by name. Returns null if the region has no policy."""
    cases = [
        when(region == region_name, float(getattr(thresholds, name)))
        for region_name, thresholds in policy.regions.items()
    ]
    return coalesce(*cases, lit(None).cast("double"))


def is_stockout() -> Column:
    """Return whether the day closed out of stock, or null if `closing_balance` is null."""
    return col("closing_balance") <= 0


def cover_days(closing: Column, adc: Column) -> Column:
    """Compute signed, unrounded days of cover. Returns null if consumption is zero or null."""
    return try_divide(closing, adc)


def days_of_cover(closing: Column, adc: Column) -> Column:
    """Compute absolute days of cover for reports, from rounded stock and rounded-up `adc`."""
    return F.round(F.abs(cover_days(F.round(closing, 2), ceil_cents(adc))), 2)


def stock_health(
    closing: Column, adc: Column, region: Column, policy: Policy
) -> Column:
    """Classify days of cover as Critical, Normal or Excess; null if cover or policy is missing."""
    cover = cover_days(closing, adc)
    excess_threshold = threshold("excess", region, policy)
    return (
        when(cover <= threshold("critical", region, policy), CRITICAL)
        .when(cover < excess_threshold, NORMAL)
        .when(cover >= excess_threshold, EXCESS)
    )


def shortfall(closing: Column, adc: Column, region: Column, policy: Policy) -> Column:
    """Compute the quantity needed to reach the region's target cover; negative for a surplus."""
    return adc * threshold("target", region, policy) - closing


def suggested_indent(
    closing: Column, adc: Column, region: Column, policy: Policy
) -> Column:
    """Compute the order quantity, rounded to two decimals.

    Returns 0 if cover is sufficient and null if the region has no policy.
    """
    shortfall_qty = shortfall(closing, adc, region, policy)
    is_covered = cover_days(closing, adc) > threshold("skip", region, policy)
    if policy.clamp_indent:
        is_covered |= shortfall_qty < 0
    return when(is_covered, 0.0).otherwise(F.round(F.abs(shortfall_qty), 2))


def replenishment_columns(policy: Policy) -> dict[str, Column]:
    """Build the days of cover, suggested order and stock health columns.

    Requires the `closing_balance`, `adc_7_days` and `store_region` columns.
    """
    closing = col("closing_balance")
    adc = col("adc_7_days")
    region = col("store_region")
    return {
        "cover_days": cover_days(closing, adc),
        "suggested_indent": suggested_indent(closing, adc, region, policy),
        "stock_health": stock_health(closing, adc, region, policy),
    }
