"""Test reports and audits on small boundary cases with hand-calculated expected results.

The run date is March 10. Malformed values are synthetic test data.
"""

from datetime import date

import pytest

from shelfcover.cli import discover_queries
from tests.support import march, noon, raw_row, values, write_tables

QUERIES = discover_queries()
METRO = [("North", "Metro Region"), ("South", "Metro Region")]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes input tables, runs a query and collects the given columns."""

    def run_query(query_name, columns, rows, **tables):
        tables.setdefault("outlet_category", METRO)
        data_dir = write_tables(tmp_path, raw_positions=rows, **tables)
        return values(QUERIES[query_name](spark, data_dir), *columns.split())

    return run_query


def stock_row(day, sku, closing, sales, store="North", **fields):
    return raw_row(day, store, sku, closing_balance=closing, sales_qty=sales, **fields)


def test_order_sheet(run):
    rows = [stock_row(9, sku, 26, 2) for sku in (1, 2, 3)]
    rows += [
        stock_row(3, 4, 30, 2),
        stock_row(2, 5, 0, 2),
        stock_row(9, 6, 30.1, 2),
        stock_row(9, 7, 40, 0),
    ]
    items = [
        (f"Item {sku}", None, None, size)
        for sku, size in ((1, 12.0), (2, 23.0), (3, 0.0))
    ]
    actual = run("order_sheet", "sku order_cases order_qty", rows, item_category=items)
    assert actual == [(1, 2, 24), (2, 2, 46), (3, None, 24), (4, None, 20)]


def test_run_out_alerts(run):
    rows = [
        stock_row(8, 1, 3, 2),
        stock_row(8, 2, 4, 2),
        stock_row(8, 3, -1, 2),
        stock_row(8, 4, 0, 0),
    ]
    rows += [stock_row(9, 1, 15, 2, "South"), stock_row(9, 1, 0, 2, "West")]
    cycles = [("North", march(-4), 7), ("South", march(10), 7), ("West", march(1), 0)]
    columns = "store_name sku run_out_date upcoming_indent_date shortfall_qty"
    assert run("run_out_alerts", columns, rows, indent_cycles=cycles) == [
        ("North", 1, march(9), march(10), 1),
        ("North", 3, march(8), march(10), 5),
        ("South", 1, march(16), march(17), 1),
    ]


def test_reorder_points(run):
    rows = [
        stock_row(8, 1, 0, 3),
        stock_row(9, 1, 12, 3),
        stock_row(8, 2, 0, 0),
        stock_row(9, 2, 17, 4),
    ]
    rows += [stock_row(6, 3, 0, 4), stock_row(9, 3, 14, 4), stock_row(2, 4, 0, 9)]
    tables = {
        "indent_cycles": [("North", march(1), 4)],
        "item_category": [("Item 2", "High", None, None)],
    }
    assert run(
        "reorder_points", "sku daily_demand reorder_point is_due", rows, **tables
    ) == [
        (1, 3, 12, False),
        (2, 2, pytest.approx(8 + 4 * 2.326348), True),
        (3, 2, pytest.approx(8 + 4 * 1.281552), False),
    ]


def test_lost_sales(run):
    positions = [
        (0, 0, 1),
        (1, 5, 4),
        (2, 5, 8),
        (3, 0, 1),
        (4, -1, 9),
        (5, None, 0),
        (6, 0, 0),
    ]
    rows = [stock_row(day, 1, closing, sales) for day, closing, sales in positions]
    actual = run("lost_sales", "month_start stockout_days sold_qty lost_qty", rows)
    assert actual == [(date(2025, 2, 1), 1, 1, 0), (march(1), 3, 10, 11)]


def test_latest_stock_position(run):
    rows = [
        stock_row(1, 1, 0, 1),
        stock_row(3, 1, 10, 3),
        stock_row(11, 1, 0, 9),
        stock_row(2, 2, 5, 0),
    ]
    columns = "sku cover_days stock_health days_since_seen is_current"
    actual = run("latest_stock_position", columns, [*rows, stock_row(11, 3, 1, 1)])
    assert actual == [(1, 5, "Critical", 7, True), (2, None, None, 8, False)]


def test_advice_as_first_known(run):
    rows = [
        stock_row(1, 1, 20, 2),
        stock_row(2, 1, 12, 2),
        stock_row(1, 1, 20, 4, ingested_at=noon(5)),
    ]
    rows += [
        stock_row(3, 1, 9, 0, ingested_at=noon(5)),
        stock_row(3, 1, 99, 0, load_dt=march(2)),
    ]
    columns = (
        "business_date first_ingested_at first_cover_days cover_days health_changed"
    )
    assert run("advice_as_first_known", columns, rows) == [
        (march(1), noon(2), 10, 5, True),
        (march(2), noon(3), 6, 4, True),
        (march(3), noon(4), 74.25, 4.5, True),
    ]


def test_advice_as_first_known_excludes_all_later_backfills(run):
    backfill = [
        stock_row(day, 1, 0, 100, ingested_at=noon(9)) for day in range(-400, 1)
    ]
    rows = [stock_row(-401, 1, 0, 1), *backfill, stock_row(1, 1, 10, 3)]
    assert run("advice_as_first_known", "business_date first_cover_days", rows)[-1] == (
        march(1),
        5,
    )


def test_store_history(run):
    names = [
        (1, "North"),
        (2, "North"),
        (2, "north"),
        (4, "north"),
        (5, "#REF!"),
        (6, "North"),
    ]
    rows = [raw_row(day, name, store_code=" s1\t") for day, name in names]
    columns = "version_no store_code store_name store_region valid_from valid_to"
    assert run(
        "store_history", columns, [*rows, raw_row(1, "South", store_code=" ")]
    ) == [
        (1, "S1", "North", "Metro Region", march(1), march(4)),
        (2, "S1", "north", None, march(4), march(6)),
        (3, "S1", "North", "Metro Region", march(6), None),
    ]


def test_product_history(run):
    names = [
        (1, "North", None),
        (1, "South", "Peas"),
        (3, "North", "Peas"),
        (4, "North", None),
    ]
    rows = [raw_row(day, store, item_name=name) for day, store, name in names]
    actual = run(
        "product_history", "version_no item_name valid_from valid_to is_current", rows
    )
    assert actual == [
        (1, "Peas", march(1), march(4), False),
        (2, None, march(4), None, True),
    ]


def test_stock_valuation(run):
    rows = [
        raw_row(1, closing_cost=10, sales_cost=30),
        raw_row(2, closing_cost=20),
        raw_row(3),
    ]
    rows += [
        raw_row(1, sku=2, closing_cost=5, sales_cost=10, shrinkage_cost=0.005),
        raw_row(0),
    ]
    columns = "goods_sold_cost wastage_cost closing_value average_value turnover"
    assert run("stock_valuation", columns, rows) == [
        (0, 0, 0, 0, None),
        (40, 0.01, 25, 20, 2),
    ]


def test_daily_stock_value(run):
    rows = [raw_row(1, closing_cost=10), raw_row(2), raw_row(2, sku=2, closing_cost=1)]
    rows.append(raw_row(30, sku=2, closing_cost=2))
    actual = run(
        "daily_stock_value",
        "business_date position_count carried_count stock_value",
        rows,
    )
    assert actual[:2] == [(march(1), 1, 0, 10), (march(2), 2, 1, 11)]
    assert actual[27:] == [
        (march(28), 2, 2, 11),
        (march(29), 1, 1, 1),
        (march(30), 1, 0, 2),
    ]


def test_critical_episodes(run):
    rows = [
        stock_row(day, 1, closing, 1)
        for day, closing in [(1, 5), (4, 0), (5, 5.1), (6, -2)]
    ]
    columns = "start_date end_date observed_days stockout_days lowest_cover next_health"
    assert run("critical_episodes", columns, rows) == [
        (march(1), march(4), 2, 1, 0, "Normal"),
        (march(6), march(6), 1, 1, -2, None),
    ]


def test_policy_change_impact(run):
    rows = [stock_row(1, sku, closing, 1) for sku, closing in enumerate([7, 15, 21])]
    actual = run(
        "policy_change_impact", "proposed_health current_indent proposed_indent", rows
    )
    assert actual == [("Critical", 18, 14), ("Excess", 0, 0), ("Normal", 10, 0)]


def test_store_freezer_use(run):
    rows = [
        stock_row(1, 1, 5, 0),
        stock_row(1, 2, -9, 0),
        stock_row(1, 3, 50, 0),
        stock_row(2, 1, 6, 0),
    ]
    tables = {
        "item_freezer_volume": [("Item 1", 2.0), ("Item 2", 1.0)],
        "freezer_capacity": [("North", 10.0)] * 2,
    }
    columns = "used_share item_count free_space over_capacity"
    actual = run("store_freezer_use", columns, rows, **tables)
    assert actual == [(1, 2, 0, False), (1.2, 1, -2, True)]


def test_consumption_backtest(run):
    rows = [
        stock_row(day, 1, 0, sales)
        for day, sales in [(0, 4), (1, 5), (2, None), (9, 11.5)]
    ]
    actual = run("consumption_backtest", "month_start pair_count mae_7 rmse_28", rows)
    assert actual == [(march(1), 2, 4, 5)]


def test_sales_outliers(run):
    sales = [17, 3, 16, 4, 10, 10, 9, 9, 9, 9, 11, 11, 11, 11]
    rows = [stock_row(day, 1, 0, qty) for day, qty in enumerate(sales)]
    rows += [stock_row(day, 2, 0, qty) for day, qty in enumerate(sales[:13])]
    assert run("sales_outliers", "sku sales_qty score", rows) == [
        (1, 3, -7),
        (1, 17, 7),
    ]


def test_balance_reconciliation(run):
    rows = [
        stock_row(1, 1, 9.004, 3, opening_balance=10, purchase_qty=2, yield_qty=50),
        stock_row(3, 1, 8, 0, opening_balance=8),
        stock_row(4, 1, 6.995, None, opening_balance=8, transfer_out_qty=1),
    ]
    columns = "business_date movement_gap previous_date carry_gap"
    actual = run("balance_reconciliation", columns, rows)
    assert actual == [(march(3), 0, march(1), -1), (march(4), -0.01, march(3), 0)]


def test_transfer_imbalance(run):
    rows = [raw_row(1, transfer_out_qty=5), raw_row(1, "South", transfer_in_qty=2)]
    rows += [raw_row(2, transfer_out_qty=0), raw_row(3, "South", transfer_in_qty=3)]
    actual = run(
        "transfer_imbalance",
        "business_date sending_stores imbalance_qty open_qty",
        rows,
    )
    assert actual == [(march(1), 1, 3, 3), (march(3), 0, -3, 0)]


def test_top_wastage_items(run):
    rows = [
        raw_row(sku=n, shrinkage_cost=cost)
        for n, cost in enumerate([1, 1, 4, 1, 2, 1, 0, -5])
    ]
    actual = run("top_wastage_items", "wastage_rank sku store_share", rows)
    assert actual == [(1, 2, 0.4), (2, 4, 0.2), (3, 0, 0.1), (4, 1, 0.1), (5, 3, 0.1)]


def test_frequent_stockouts(run):
    rows = [stock_row(1, sku, 0, 0) for sku in range(399)]
    rows += [stock_row(2, 7, -1, 0), stock_row(2, 8, None, 0), stock_row(2, 9, 0.1, 0)]
    actual = run("approx_frequent_stockouts", "sku stockout_days total_stockouts", rows)
    assert actual == [(7, 2, 400)]


def test_grain_violations_and_dimension_conflicts(run):
    rows = [raw_row(), raw_row(store=" north"), raw_row(2, "South"), raw_row(2, "West")]
    tables = {"outlet_category": [*METRO, ("South", "Hill Region")]}
    violations = run(
        "grain_violations", "store_name copies store_spellings", rows, **tables
    )
    assert violations == [(" north", 2, 2), ("South", 2, 1)]
    conflicts = run(
        "dimension_key_conflicts", "match_name row_count name_count", rows, **tables
    )
    assert conflicts == [("NORTH", 2, 2), ("SOUTH", 2, 1)]


def test_master_join_audit(run):
    tables = {
        "store_master": [{"outlet_name": "NORTH"}] * 2,
        "freezer_capacity": [("north", 1.0)],
        "indent_cycles": [("North", None, None)] * 2,
        "item_category": [{"item_name": "Item 1"}],
    }
    columns = "master_name problem match_count position_rows"
    assert run("master_join_audit", columns, [raw_row(1), raw_row(2)], **tables) == [
        ("freezer_capacity", "missing", 0, 2),
        ("indent_cycles", "repeated", 2, 2),
    ]


def test_cast_failure_report(run):
    rows = [
        raw_row(sales_qty=text) for text in (None, "", " ", " 1e2 ", "NaN", "12.5d")
    ]
    actual = run(
        "cast_failure_report", "bad_count null_count blank_count bad_example", rows
    )
    assert len(actual) == 29 and actual[-1] == (2, 1, 2, "12.5d")


def test_payload_drift_report(run):
    payloads = [
        '{"lot": ""}',
        '{"lot": 1, "Lot": null}',
        '{"x": 1},"y": 2',
        '[{"z": 1}]',
    ]
    rows = [
        raw_row(day, extra_fields=payload) for day, payload in enumerate(payloads, 1)
    ]
    actual = run(
        "payload_drift_report",
        "in_contract field_name row_count last_ingested_at",
        rows,
    )
    assert actual[:2] == [
        (False, "lot", 2, noon(3)),
        (True, "business_date", 4, noon(5)),
    ]
