"""Edge case tests for data quality checks and audits."""

from shelfcover.models.masters import Masters
from shelfcover.quality.completeness import find_reporting_gaps
from shelfcover.quality.keys import find_key_collisions
from shelfcover.quality.loads import (
    find_missed_loads,
    compare_reload_coverage,
    find_restatements,
)
from shelfcover.quality.masters import suggest_names
from tests.support import make_bronze, march, noon, raw_row, table, values


def raw(spark, rows):
    return table(spark, "raw_positions", rows)


def test_lower_precedence_record_is_not_a_restatement(spark):
    rows = [
        raw_row(sales_qty="5"),
        raw_row(sales_qty="5.0", ingested_at=noon(3)),
        raw_row(sales_qty="n/a", ingested_at=noon(4), load_dt=None),
        raw_row(sales_qty="9", ingested_at=noon(5)),
    ]
    restatements = find_restatements(raw(spark, rows))
    assert values(restatements, "old_sales_qty", "new_sales_qty", "days_late") == [
        (5, None, 3)
    ]


def test_load_at_lookback_boundary_is_not_missed(spark):
    late_rows = [raw_row(day, ingested_at=noon(25)) for day in (11, 12)]
    undated_rows = [raw_row(load_dt=None, ingested_at=noon(day)) for day in (21, 25)]
    missed_loads = find_missed_loads(
        raw(spark, [raw_row(20), *late_rows, *undated_rows])
    )
    assert values(missed_loads, "load_dt", "days_behind") == [
        (None, None),
        (march(11), 9),
    ]


def test_reload_is_partial_only_above_ten_percent_store_loss(spark):
    loads = {2: range(10), 3: range(1, 11), 4: range(3, 11), 5: ["", None]}
    rows = [
        raw_row(store_code=code, ingested_at=noon(day))
        for day in loads
        for code in loads[day]
    ]
    reloads = compare_reload_coverage(raw(spark, rows))
    assert values(reloads, "stores_lost", "stores_added", "is_partial") == [
        (1, 1, False),
        (2, 0, True),
        (8, 0, True),
    ]


def test_key_collisions_ignore_superseded_loads(spark):
    rows = [raw_row(sku="1"), raw_row(sku="01"), raw_row(sku="1", ingested_at=noon(5))]
    rows += [raw_row(sku=None, store_code="A"), raw_row(sku="A", store_code=None)]
    assert find_key_collisions(raw(spark, rows)).collect() == [
        (march(1), "North", None, 2, 2, 2, "A", None)
    ]


def test_name_suggestions_rank_by_edit_distance_then_name(spark):
    bronze = make_bronze(
        spark, [raw_row(store=name) for name in ("Cafe", " HILL", "Quay", "Mill")]
    )
    master_rows = [(name, None) for name in ("Café", "Cake", "Hill", "hill", "Mill")]
    masters = Masters({"outlet_category": table(spark, "outlet_category", master_rows)})
    suggestions = suggest_names(bronze, masters)
    assert values(suggestions, *suggestions.columns[1:]) == [
        (" HILL", "Hill", 0, 3),
        ("Cafe", "Café", 1, 2),
        ("Quay", None, None, 0),
    ]


def test_reporting_gaps_exclude_non_trading_days(spark):
    reported_days = {"North": (1, 2, 4, 5, 6), "South": (2, 6)}
    rows = [
        raw_row(day, store) for store, days in reported_days.items() for day in days
    ]
    assert find_reporting_gaps(raw(spark, rows)).collect() == [
        ("South", march(3), march(5), 2)
    ]
