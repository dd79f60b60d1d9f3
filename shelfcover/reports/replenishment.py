"""Replenishment reports: order quantities, projected stockouts and inter-store transfers."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    floor,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfcover.functions.numbers import coalesce_zero, remove_float_noise
from shelfcover.functions.stock import (
    CRITICAL,
    EXCESS,
    replenishment_columns,
    shortfall,
)
from shelfcover.models.bronze import filter_complete_keys
from shelfcover.models.masters import Masters
from shelfcover.models.silver import filter_valid_stores
from shelfcover.operators.merge import null_safe_join
from shelfcover.operators.ordered import with_preceding_aggregates
from shelfcover.operators.ranking import first_per_key
from shelfcover.operators.sizing import estimate_max_group_rows
from shelfcover.policy import DEFAULT_POLICY, Policy
from shelfcover.schema import STORE_SKU
from shelfcover.sources.storage import materialize

# Positions older than this are stale and no longer reflect on-hand stock.
MAX_POSITION_AGE_DAYS = 7

# Target probability of no stockout during an order cycle, by criticality.
SERVICE_LEVELS = {"High": 0.99, "Medium": 0.95, "Low": 0.9}


def assess_positions(
    consumption: DataFrame, masters: Masters, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add days of cover, suggested order and health band to valid stores' fully keyed positions.

    `masters` must include the regions, and should be deduplicated to avoid join fan-out.
    """
    positions = masters.attach(filter_complete_keys(filter_valid_stores(consumption)))
    return positions.withColumns(replenishment_columns(policy))


def get_latest_positions(positions: DataFrame, run_date: date) -> DataFrame:
    """Return the latest position per store and SKU as of `run_date`, with its age in days."""
    history = positions.filter(col("business_date") <= run_date)
    age = datediff(lit(run_date), "business_date")
    latest = first_per_key(history, STORE_SKU, [desc("business_date")])
    return latest.withColumns(
        {"days_since_seen": age, "is_current": age <= MAX_POSITION_AGE_DAYS}
    )


def round_orders_to_cases(latest: DataFrame) -> DataFrame:
    """Return suggested orders for selling items, rounded up to whole cases where applicable."""
    orders = latest.withColumns(_build_order_columns()).filter(
        col("order_qty").isNotNull()
    )
    detail_cols = ("business_date", "item_name", "suggested_indent", "case_size")
    return orders.select(*STORE_SKU, *detail_cols, "order_cases", "order_qty")


def find_projected_stockouts(latest: DataFrame, run_date: date) -> DataFrame:
    """Return items projected to run out before the store's next order date, with the shortfall."""
    cycle = col("indent_cycle")
    cover = col("cover_days")
    cycles_due = ceil(try_divide(datediff(lit(run_date), "last_indent_date"), cycle))
    offset_days = greatest(cycles_due, lit(1)) * cycle
    next_order_date = date_add("last_indent_date", offset_days.cast("int"))
    days_to_next_order = datediff(next_order_date, "business_date")
    days_covered = floor(greatest(cover, lit(0))).cast("int")
    return (
        latest.filter(_is_selling() & (cycle > 0))
        .filter(cover < days_to_next_order)
        .select(
            *STORE_SKU,
            "item_name",
            "criticality",
            "business_date",
            cover,
            date_add("business_date", days_covered).alias("run_out_date"),
            next_order_date.alias("upcoming_indent_date"),
            ((days_to_next_order - cover) * col("adc_7_days")).alias("shortfall_qty"),
        )
    )


def cap_orders_to_freezer_capacity(latest: DataFrame) -> DataFrame:
    """Cap orders for frozen items at each store's free freezer capacity.

    Space is allocated in ascending order of cover, and the item that reaches capacity gets as
    many whole units as still fit. Orders are not capped for stores with unknown capacity.
    """
    unit_volume = col("frozen_capacity_in_ltr_for_one_unit")
    order_qty = col("order_qty")
    on_hand_volume = greatest("closing_balance", lit(0.0)) * unit_volume
    frozen = materialize(
        latest.filter(col("is_current") & (unit_volume > 0))
        .withColumns({**_build_order_columns(), "held_space": on_hand_volume})
        .select(
            *STORE_SKU,
            "cover_days",
            order_qty,
            unit_volume,
            "held_space",
            "available_space_in_ltr",
        )
    )
    prioritized_orders = with_preceding_aggregates(
        frozen.filter(order_qty.isNotNull()),
        ["store_name"],
        ["cover_days", "sku"],
        {"promised_space": (F.sum, order_qty * unit_volume)},
        group_bound=estimate_max_group_rows(frozen, ["store_name"]),
    )
    store_usage = frozen.groupBy("store_name").agg(
        F.sum("held_space").alias("used_space")
    )

    free_space = (
        col("available_space_in_ltr")
        - col("used_space")
        - coalesce_zero("promised_space")
    )
    max_units = greatest(floor(col("free_space") / unit_volume), lit(0))
    exceeds_capacity = col("free_space") < order_qty * unit_volume
    return (
        null_safe_join(prioritized_orders, store_usage, ["store_name"])
        .withColumn("free_space", remove_float_noise(free_space))
        .withColumn(
            "fitted_qty", when(exceeds_capacity, max_units).otherwise(order_qty)
        )
        .select(*STORE_SKU, "cover_days", order_qty, "free_space", "fitted_qty")
    )


def compute_reorder_points(
    positions: DataFrame,
    masters: Masters,
    run_date: date,
    service_levels: Mapping[str, float] = SERVICE_LEVELS,
    lookback_days: int = 28,
) -> DataFrame:
    """Compute the reorder point of each current item from its demand mean and variance.

    The reorder point is one order cycle's demand plus safety stock. `service_levels` sets the
    service level by criticality, and items with no match get the lowest. Demand is measured over
    the `lookback_days` calendar days ending at the latest position, or the full history if shorter.
    `masters` must have one order cycle per store and one criticality per item.
    """
    day = col("business_date")
    series_window = Window.partitionBy(*STORE_SKU)
    sales = when(col("age") < lookback_days, greatest("sales_qty", lit(0.0)))
    num_days = least(F.max("age") + 1, lit(lookback_days))
    mean = F.sum(sales) / num_days
    demand = (
        filter_valid_stores(positions.filter(day <= run_date))
        .withColumn("age", datediff(F.max(day).over(series_window), day))
        .groupBy(*STORE_SKU)
        .agg(
            F.max(day).alias("business_date"),
            *[
                max_by(name, day).alias(name)
                for name in ("item_name", "closing_balance")
            ],
            mean.alias("daily_demand"),
            greatest(F.sum(sales * sales) / num_days - mean * mean, lit(0.0)).alias(
                "variance"
            ),
        )
        .filter(day >= run_date - timedelta(MAX_POSITION_AGE_DAYS))
    )

    z_scores = {
        name: NormalDist().inv_cdf(level) for name, level in service_levels.items()
    }
    z_exprs = [
        when(col("criticality") == name, z_score) for name, z_score in z_scores.items()
    ]
    cycle = col("indent_cycle")
    safety_stock = coalesce(*z_exprs, lit(min(z_scores.values()))) * sqrt(
        col("variance") * cycle
    )
    reorder_point = col("daily_demand") * cycle + safety_stock
    return (
        masters.attach(demand)
        .filter(cycle > 0)
        .select(
            *STORE_SKU,
            day,
            "criticality",
            cycle,
            "closing_balance",
            "daily_demand",
            safety_stock.alias("safety_stock"),
            reorder_point.alias("reorder_point"),
            (col("closing_balance") < remove_float_noise(reorder_point)).alias(
                "is_due"
            ),
        )
    )


def propose_transfers(latest: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Propose whole-unit transfers from Excess to Critical stores within each SKU and region.

    The largest surplus is allocated to the lowest cover first. Running totals turn a group's
    surpluses and deficits into two sequences of intervals, and each overlap between them is a
    transfer. Every overlap begins at the start of one of its intervals, so a single sweep in
    start order finds them all without a self-join on stores.
    """
    group_keys = ["sku", "store_region"]
    is_source, units = col("gives"), col("units")
    imbalances = materialize(_compute_surpluses_and_deficits(latest, policy))
    max_group_rows = estimate_max_group_rows(imbalances, group_keys)

    order_by = [
        when(is_source, units).desc(),
        when(~is_source, col("cover_days")),
        "store_name",
    ]
    offsets = with_preceding_aggregates(
        imbalances,
        [*group_keys, "gives"],
        order_by,
        {"ahead": (F.sum, units)},
        max_group_rows,
    )
    start = coalesce("ahead", lit(0))
    intervals = offsets.withColumns({"start": start, "end": start + units})

    interval = struct("end", "store_name")
    last_interval_aggs = {
        "giver": (F.max, when(is_source, interval)),
        "taker": (F.max, when(~is_source, interval)),
    }
    swept = with_preceding_aggregates(
        intervals, group_keys, ["start", "gives"], last_interval_aggs, max_group_rows
    )
    source = when(is_source, interval).otherwise(col("giver"))
    destination = when(~is_source, interval).otherwise(col("taker"))
    return swept.filter((source["end"] > start) & (destination["end"] > start)).select(
        *group_keys,
        source["store_name"].alias("from_store"),
        destination["store_name"].alias("to_store"),
        (least(source["end"], destination["end"]) - start)
        .cast("long")
        .alias("transfer_qty"),
    )


def _compute_surpluses_and_deficits(latest: DataFrame, policy: Policy) -> DataFrame:
    health = col("stock_health")
    region = col("store_region")
    shortfall_qty = shortfall(col("closing_balance"), col("adc_7_days"), region, policy)
    surplus = floor(-shortfall_qty)
    deficit = ceil("suggested_indent")
    # Cast to decimal so the running totals can't overflow.
    units = (
        when(health == EXCESS, surplus)
        .when(health == CRITICAL, deficit)
        .cast("decimal(20,0)")
    )
    return (
        latest.filter(_is_selling())
        .withColumns({"gives": health == EXCESS, "units": units})
        .filter(col("units") > 0)
        .select(*STORE_SKU, "store_region", "cover_days", "gives", "units")
    )


def _build_order_columns() -> dict[str, Column]:
    """Build `order_cases` and `order_qty`; both are null when there is nothing to order."""
    indent = when(
        _is_selling() & (col("suggested_indent") > 0), col("suggested_indent")
    )
    cases = when(col("case_size") > 0, ceil(indent / col("case_size")))
    return {
        "order_cases": cases,
        "order_qty": coalesce(cases * col("case_size"), indent),
    }


def _is_selling() -> Column:
    return col("is_current") & (col("adc_7_days") > 0)
