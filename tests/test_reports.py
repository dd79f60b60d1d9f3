"""Tests for reports using reference implementations, worked examples and estimate error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, date_add, floor, lit

from shelfcover.definitions import definition
from shelfcover.functions.stock import replenishment_columns
from shelfcover.operators.sizing import TASK_ROWS_SETTING
from shelfcover.policy import DEFAULT_POLICY
from shelfcover.reports import (
    consumption,
    estimates,
    movements,
    queries,
    replenishment,
    valuation,
)
from shelfcover.session import settings
from shelfcover.sources.storage import create_literal_df
from tests.compare import run_sql
from tests.support import make_bronze, march, raw_row, values


def make_metro_positions(spark, balances):
    """Build current positions selling one unit a day from (store, SKU, closing balance) tuples."""
    df = create_literal_df(
        spark, balances, "store_name string, sku int, closing_balance double"
    )
    constants = {"store_region": "Metro Region", "adc_7_days": 1.0, "is_current": True}
    df = df.withColumns({name: lit(value) for name, value in constants.items()})
    return df.withColumns(replenishment_columns(DEFAULT_POLICY))


@pytest.mark.parametrize("task_rows", [5, 1000])
def test_transfers_match_unit_by_unit_allocation(spark, task_rows):
    rng = Random(3)
    balances = {f"Store {i}": rng.randrange(-5, 45) for i in range(120)}
    surplus_stores = sorted(
        (-stock, store) for store, stock in balances.items() if stock >= 25
    )
    deficit_stores = sorted(
        (stock, store) for store, stock in balances.items() if stock <= 5
    )
    supply = [store for _, store in surplus_stores for _ in range(balances[store] - 25)]
    demand = [store for _, store in deficit_stores for _ in range(25 - balances[store])]
    expected = defaultdict(int)
    for pair in zip(supply, demand, strict=False):
        expected[pair] += 1

    positions = make_metro_positions(
        spark, [(store, 1, stock) for store, stock in balances.items()]
    )
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        actual = replenishment.propose_transfers(positions).collect()
    assert sorted(row[2:] for row in actual) == sorted(
        (*pair, qty) for pair, qty in expected.items()
    )


def test_freezer_capacity_is_allocated_to_most_urgent_order_first(spark):
    balances = [("North", 1, 5), ("North", 2, 0), ("North", 3, 10), ("North", 4, 30)]
    capped_df = replenishment.cap_orders_to_freezer_capacity(
        make_metro_positions(spark, balances)
        .withColumn("case_size", lit(0.0))
        .withColumn("frozen_capacity_in_ltr_for_one_unit", lit(2.0))
        .withColumn("available_space_in_ltr", lit(155.0))
    )
    assert values(capped_df, "sku", "order_qty", "fitted_qty") == [
        (1, 20, 7),
        (2, 25, 25),
        (3, 15, 0),
    ]


def test_calendar_consumption_counts_unreported_days_as_zero(spark):
    rows = [raw_row(1, sales_qty=6, closing_balance=9), raw_row(3, sales_qty=3)]
    daily_df = consumption.compute_calendar_consumption(
        make_bronze(spark, rows)
    ).orderBy("business_date")
    actual = daily_df.select("observed", "closing_balance", "calendar_adc_7").collect()
    assert actual == [(True, 9, 6), (False, 9, 3), (True, 9, 3)]


def test_purchases_update_weighted_average_cost(spark):
    rows = [
        raw_row(1, opening_balance=0, opening_cost=5),
        raw_row(
            2, opening_balance=10, opening_cost=20, purchase_qty=10, purchase_cost=40
        ),
        raw_row(
            5, opening_balance=10, opening_cost=999, purchase_qty=10, purchase_cost=0
        ),
        raw_row(9, opening_balance=-5, purchase_qty=2, purchase_cost=10),
    ]
    costs = valuation.compute_weighted_average_costs(make_bronze(spark, rows))
    assert [cost for _, cost in values(costs, "business_date", "unit_cost")] == [
        None,
        3,
        3,
        5,
    ]


def test_abc_classes_change_exactly_at_thresholds(spark):
    costs = (0.7, 0.1, 0.1, 0.05, 0.05, -1)
    rows = [raw_row(sku=sku, sales_cost=cost) for sku, cost in enumerate(costs)]
    classes = values(
        valuation.classify_by_value(make_bronze(spark, rows)), "sku", "abc_class"
    )
    assert classes == list(enumerate("AABBC"))


def test_fifo_aging_assigns_stock_to_latest_receipts(spark):
    rows = [raw_row(1, sku=sku, purchase_qty=10) for sku in (1, 2, 3)]
    rows += [
        raw_row(2, sku=sku, transfer_in_qty=0.7, housemade_qty=0.1) for sku in (1, 2, 3)
    ]
    rows += [
        raw_row(4, sku=sku, closing_balance=qty)
        for sku, qty in {1: 0.8, 2: 12.8, 3: -1}.items()
    ]
    aging_df = movements.compute_fifo_stock_aging(make_bronze(spark, rows))
    lots = values(aging_df, "sku", "age_days", "on_hand_qty")
    assert [lot[:2] for lot in lots] == [(1, 2), (2, None), (2, 2), (2, 3)]
    assert [lot[2] for lot in lots] == pytest.approx([0.8, 2, 0.8, 10])


def test_dead_stock_is_flagged_after_exactly_four_weeks(spark):
    rows = [
        raw_row(-18, sku=1, sales_qty=1),
        raw_row(-17, sku=2, sales_qty=1),
        raw_row(-30, sku=3),
    ]
    rows += [raw_row(10, sku=sku, closing_balance=5) for sku in (1, 2, 3)]
    rows += [raw_row(-90, sku=4), raw_row(-19, sku=4, closing_balance=5)]
    idle_df = movements.find_idle_stock(make_bronze(spark, rows), march(10))
    assert values(idle_df, "sku", "last_sale_date", "idle_days") == [
        (1, march(-18), 28),
        (3, None, 40),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "dirty_dir"])
def test_approx_cover_quantiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for row in run_sql(definition("replenishment_metrics"), data_dir).to_pylist():
        if row["cover_days"] is not None:
            month = row["business_date"].replace(day=1)
            groups[month, row["store_region"]].append(row["cover_days"])

    actual = queries.approx_cover_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.position_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        cover_days = sorted(groups[row[:2]])
        tolerance = 0.005 * len(cover_days) + 1
        for percentile in estimates.PERCENTILES:
            value = row[f"p{percentile}"]
            min_rank = bisect_left(cover_days, value) + 1
            max_rank = bisect_right(cover_days, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(cover_days)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("folder", ["sample_dir", "dirty_dir"])
def test_approx_active_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = run_sql(definition("exact_active_counts"), data_dir).sort_by(
        "business_date"
    )
    approximate = (
        queries.approx_active_counts(spark, data_dir).orderBy("business_date").collect()
    )
    for actual, expected in zip(
        approximate, zip(*exact.to_pydict().values(), strict=True), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_active_counts_are_within_tolerance_beyond_exact_sketch_capacity(spark):
    positions = spark.range(300_000).select(
        date_add(lit(march(1)), (col("id") / 100_000).cast("int")).alias(
            "business_date"
        ),
        floor(col("id") / 5).cast("string").alias("store_name"),
        floor(col("id") / 2).alias("sku"),
        lit(1.0).alias("sales_qty"),
    )
    latest_row = max(estimates.estimate_trailing_active_counts(positions).collect())
    assert latest_row[1:] == pytest.approx(
        (300_000, 60_000, 150_000, 180_000), rel=0.05
    )
