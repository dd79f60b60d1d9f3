"""Stock health over time and across the organisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    grouping_id,
    lead,
    lit,
    max_by,
    when,
)

from shelfcover.functions.numbers import coalesce_zero
from shelfcover.functions.stock import (
    CRITICAL,
    EXCESS,
    NORMAL,
    is_stockout,
    replenishment_columns,
)
from shelfcover.models.bronze import series_window_by_date
from shelfcover.models.masters import Masters
from shelfcover.policy import Policy
from shelfcover.schema import STORE_SKU

# Store management hierarchy, from the top down, and the dashboard label for each rollup level.
HIERARCHY = ("store_region", "area_coach", "field_coach")
LEVEL_NAMES = ("chain", "region", "area_coach", "field_coach")


def build_health_rollup(mart: DataFrame) -> DataFrame:
    """Roll up daily health band counts and suggested orders from field coach to chain level."""
    bands = {"critical": CRITICAL, "normal": NORMAL, "excess": EXCESS, "unbanded": None}
    health = col("stock_health")
    agg_exprs = {
        **{
            f"{name}_count": count_if(health.eqNullSafe(band))
            for name, band in bands.items()
        },
        "suggested_indent": coalesce_zero(F.sum("suggested_indent")),
    }
    # Pre-aggregate by store, because grouping sets replicate each input row once per level.
    store_totals = mart.groupBy("business_date", *HIERARCHY, "store_name").agg(
        count("*").alias("positions"),
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )
    grouping_sets = [
        ["business_date", *HIERARCHY[:depth]] for depth in range(len(LEVEL_NAMES))
    ]
    depth = len(HIERARCHY) - bit_count(grouping_id())
    rolled_up = store_totals.groupingSets(
        grouping_sets, "business_date", *HIERARCHY
    ).agg(
        get(lit(list(LEVEL_NAMES)), depth).alias("rollup_level"),
        F.sum("positions").alias("position_count"),
        count_distinct("store_name").alias("store_count"),
        *[F.sum(name).alias(name) for name in agg_exprs],
    )
    return rolled_up.select(
        "business_date",
        "rollup_level",
        *HIERARCHY,
        "position_count",
        "store_count",
        *agg_exprs,
    )


def find_critical_periods(assessed: DataFrame) -> DataFrame:
    """Summarize consecutive Critical rows per store and SKU, with the next row's date and health."""
    is_critical = col("stock_health").eqNullSafe(CRITICAL)
    cumulative_window = series_window_by_date().rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_period_ids = assessed.withColumns(
        {
            "spell": count_if(~is_critical).over(cumulative_window),
            "next_date": lead("business_date").over(series_window_by_date()),
            "next_health": lead("stock_health").over(series_window_by_date()),
        }
    )
    return (
        with_period_ids.filter(is_critical)
        .groupBy(*STORE_SKU, "spell")
        .agg(
            F.min("business_date").alias("start_date"),
            F.max("business_date").alias("end_date"),
            count("*").alias("observed_days"),
            count_if(is_stockout()).alias("stockout_days"),
            F.min("cover_days").alias("lowest_cover"),
            max_by("next_date", "business_date").alias("next_date"),
            max_by("next_health", "business_date").alias("next_health"),
        )
        .drop("spell")
    )


def compare_policies(assessed: DataFrame, proposed: Policy) -> DataFrame:
    """Compare health bands and suggested orders under the current and proposed policies by region."""
    proposed_columns = replenishment_columns(proposed)
    return assessed.groupBy(
        "store_region",
        col("stock_health").alias("current_health"),
        proposed_columns["stock_health"].alias("proposed_health"),
    ).agg(
        count("*").alias("position_count"),
        F.sum("suggested_indent").alias("current_indent"),
        F.sum(proposed_columns["suggested_indent"]).alias("proposed_indent"),
    )


def compute_freezer_utilization(
    bronze: DataFrame, volumes: Masters, capacities: Masters
) -> DataFrame:
    """Compare each store's daily frozen stock volume, in litres, with its freezer capacity."""
    closing = col("closing_balance")
    unit_volume = col("frozen_capacity_in_ltr_for_one_unit")
    valid_positions = bronze.dropna(
        subset=["business_date", "store_name", "closing_balance"]
    )
    daily_usage = (
        volumes.attach(valid_positions)
        .filter(unit_volume.isNotNull())
        .groupBy("business_date", "store_name")
        .agg(
            count("*").alias("item_count"),
            F.sum(greatest(closing, lit(0.0)) * unit_volume).alias("consumed_space"),
        )
    )
    consumed = col("consumed_space")
    capacity = col("available_space_in_ltr")
    return capacities.attach(daily_usage).withColumns(
        {
            "free_space": capacity - consumed,
            "over_capacity": consumed > capacity,
            "used_share": when(capacity > 0, consumed / capacity),
        }
    )
