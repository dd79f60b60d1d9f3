"""Inventory valuation, cost of goods sold and wastage reports.

All functions expect positions from `filter_complete_keys`, so the row count per store and SKU is
bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from shelfcover.functions.dates import month_start
from shelfcover.functions.numbers import coalesce_zero, rounded_sum
from shelfcover.models.bronze import series_window_by_date
from shelfcover.operators.merge import null_safe_join
from shelfcover.operators.ordered import with_preceding_aggregates
from shelfcover.operators.ranking import top_per_key
from shelfcover.operators.sizing import estimate_max_group_rows
from shelfcover.schema import POSITION_KEY, STORE_SKU
from shelfcover.sources.storage import materialize

_BUCKET_DAYS = 32
_STORE_MONTH = ("month_start", "store_name")


def compute_monthly_valuation(positions: DataFrame) -> DataFrame:
    """Compute cost of goods sold, wastage, purchases, stock value and turnover per store-month."""
    value = col("closing_cost")
    aggregates = {
        "goods_sold_cost": F.sum("sales_cost"),
        "wastage_cost": F.sum("shrinkage_cost"),
        "purchase_cost": F.sum("purchase_cost"),
        "closing_value": max_by(value, when(value.isNotNull(), col("business_date"))),
    }
    average = col("average_value")
    return (
        positions.groupBy(month_start(), *STORE_SKU)
        .agg(
            *[expr.alias(name) for name, expr in aggregates.items()],
            avg(value).alias("mean"),
        )
        .groupBy(*_STORE_MONTH)
        .agg(
            *[rounded_sum(name).alias(name) for name in aggregates],
            coalesce_zero(F.sum("mean")).alias("average_value"),
        )
        .withColumn("turnover", when(average >= 0.01, col("goods_sold_cost") / average))
    )


def compute_daily_stock_value(
    positions: DataFrame, max_fill_days: int = 27
) -> DataFrame:
    """Compute chain-wide stock value per calendar day and category.

    Each position is forward-filled until the next one for its store and SKU, for at most
    `max_fill_days` days. Positions with the same fill length are pre-aggregated, so only the
    aggregates are exploded into daily rows.
    """
    gap_days = (
        datediff(lead("business_date").over(series_window_by_date()), "business_date")
        - 1
    )
    spans = materialize(
        positions.filter(col("closing_cost").isNotNull())
        .withColumn("days_carried", least(gap_days, lit(max_fill_days)))
        .groupBy("business_date", "category", "days_carried")
        .agg(count("*").alias("positions"), F.sum("closing_cost").alias("value"))
    )
    max_date = spans.agg(F.max("business_date")).scalar()
    return (
        spans.withColumn("age", explode(sequence(lit(0), "days_carried")))
        .withColumn("business_date", date_add("business_date", "age"))
        .filter(col("business_date") <= max_date)
        .groupBy("business_date", "category")
        .agg(
            F.sum("positions").alias("position_count"),
            F.sum(when(col("age") > 0, col("positions")).otherwise(0)).alias(
                "carried_count"
            ),
            rounded_sum("value").alias("stock_value"),
        )
    )


def classify_by_value(
    positions: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to each store's items by descending cost of sales.

    Items are class A until the cumulative share reaches `a_percent`, B until `b_percent`, then C.
    """
    # Whole cents sum exactly, so items on a class boundary are classified deterministically.
    cents = rint(col("consumption_value") * 100)
    items = materialize(
        positions.groupBy(*STORE_SKU)
        .agg(rounded_sum("sales_cost").alias("consumption_value"))
        .filter(col("consumption_value") > 0)
    )
    ranked = with_preceding_aggregates(
        items,
        ["store_name"],
        [desc("consumption_value"), "sku"],
        {"items_before": (F.sum, lit(1)), "cents_before": (F.sum, cents)},
        group_bound=estimate_max_group_rows(items, ["store_name"]),
    ).fillna(0, ["items_before", "cents_before"])
    store_totals = items.groupBy("store_name").agg(F.sum(cents).alias("store_cents"))

    preceding_cents = col("cents_before")
    total_cents = col("store_cents")
    abc_class = (
        when(preceding_cents * 100 < total_cents * a_percent, "A")
        .when(preceding_cents * 100 < total_cents * b_percent, "B")
        .otherwise("C")
    )
    return null_safe_join(ranked, store_totals, ["store_name"]).select(
        *STORE_SKU,
        "consumption_value",
        (col("items_before") + 1).cast("int").alias("value_rank"),
        ((preceding_cents + cents) / total_cents).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def rank_skus_by_wastage_cost(positions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top SKUs by shrinkage cost per store and month, with their share of the total."""
    cost = col("wastage_cost")
    wastage = materialize(
        positions.filter((col("shrinkage_cost") != 0) | (col("shrinkage_qty") != 0))
        .groupBy(month_start(), *STORE_SKU)
        .agg(
            rounded_sum("shrinkage_cost").alias("wastage_cost"),
            rounded_sum("shrinkage_qty").alias("wastage_qty"),
        )
        .filter(cost > 0)
    )
    top_skus = top_per_key(
        wastage, _STORE_MONTH, [cost.desc(), "sku"], top_n, "wastage_rank"
    )
    store_totals = wastage.groupBy(*_STORE_MONTH).agg(F.sum(cost).alias("store_cost"))
    share = (cost / col("store_cost")).alias("store_share")
    return null_safe_join(top_skus, store_totals, _STORE_MONTH).select(
        *_STORE_MONTH, "wastage_rank", "sku", cost, "wastage_qty", share
    )


def compute_weighted_average_costs(positions: DataFrame) -> DataFrame:
    """Value each position at its moving weighted average purchase cost.

    Each average depends on the previous one, which no window function can express, so the daily
    rows of each store and SKU are collected into an array and folded in date order. Appending
    copies the array, so the fold runs in small chunks and concatenates the results.
    """
    quantity_cols = ("opening_balance", "purchase_qty", "sales_qty", "closing_balance")
    zero_filled = [coalesce_zero(name).alias(name) for name in quantity_cols]
    day_struct = struct("business_date", *zero_filled, "opening_cost", "purchase_cost")

    def append_day_cost(costs: Column, day: Column) -> Column:
        return array_append(
            costs, _next_average_cost(try_element_at(costs, lit(-1)), day)
        )

    def append_chunk_costs(costs: Column, start: Column) -> Column:
        last_cost = array(try_element_at(costs, lit(-1)))
        chunk_costs = aggregate(
            F.slice("days", start, _BUCKET_DAYS), last_cost, append_day_cost
        )
        return concat(costs, F.slice(chunk_costs, 2, _BUCKET_DAYS))

    chunk_starts = sequence(lit(1), size("days"), lit(_BUCKET_DAYS))
    unit_costs = aggregate(
        chunk_starts, array().cast("array<double>"), append_chunk_costs
    )
    unit_cost = col("unit_cost")
    return (
        # Repartition first: a map-side collect_list would not reduce the shuffled data.
        positions.repartition(*STORE_SKU)
        .groupBy(*STORE_SKU)
        .agg(sort_array(collect_list(day_struct)).alias("days"))
        .select(
            *STORE_SKU, inline(arrays_zip("days", unit_costs)).alias("day", "unit_cost")
        )
        .withColumn("business_date", col("day.business_date"))
        .select(
            *POSITION_KEY,
            unit_cost,
            (col("day.sales_qty") * unit_cost).alias("goods_sold_value"),
            (col("day.closing_balance") * unit_cost).alias("closing_value"),
        )
    )


def _next_average_cost(previous_avg: Column, day: Column) -> Column:
    """Return the average unit cost after `day`, seeded from opening stock if it has a value."""
    opening_qty = greatest(day["opening_balance"], lit(0.0))
    opening_cost = day["opening_cost"]
    purchase_qty = day["purchase_qty"]
    purchase_cost = day["purchase_cost"]
    opening_avg = coalesce(
        previous_avg,
        when((opening_qty > 0) & (opening_cost > 0), opening_cost / opening_qty),
    )
    weighted_avg = coalesce(
        (opening_qty * opening_avg + purchase_cost) / (opening_qty + purchase_qty),
        purchase_cost / purchase_qty,
    )
    return when((purchase_qty > 0) & (purchase_cost > 0), weighted_avg).otherwise(
        opening_avg
    )
