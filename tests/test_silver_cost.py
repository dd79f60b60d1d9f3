"""Tests for the shuffles needed to build the silver and fact tables from raw positions."""

import pytest

from shelfcover.models import queries
from shelfcover.models.silver import build_main, resolve_positions, resolve_raw
from shelfcover.operators.dealing import PARTITION_ROWS_SETTING
from shelfcover.operators.sizing import TASK_ROWS_SETTING
from shelfcover.session import settings
from tests.compare import assert_same_rows
from tests.support import (
    make_bronze,
    get_executed_plan,
    make_position_rows,
    make_masters,
    raw_row,
    track_shuffled_rows,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("many"), raw_positions=make_position_rows()
    )


def test_item_rename_correction_takes_precedence_in_small_and_large_stores(spark):
    sku_counts = {"Depot": 20, "North": 2, None: 1}
    keys = [
        (day, store, sku)
        for day in (1, 2, 3)
        for store in sku_counts
        for sku in range(sku_counts[store])
    ]
    rows = [raw_row(*key, sales_qty=key[0]) for key in keys]
    rows += [
        raw_row(*key, item_name="New", sales_qty=9, load_dt=None) for key in keys[::2]
    ]
    masters = make_masters(spark, item_freezer_volume=[("New", 1.0), ("New", 2.0)])
    with settings(spark, {PARTITION_ROWS_SETTING: 320}):
        result_df = build_main(
            resolve_raw(table(spark, "raw_positions", rows), masters)
        )
    assert_same_rows(
        result_df, build_main(resolve_positions(make_bronze(spark, rows), masters))
    )


def test_join_fanout_on_short_series_adds_no_shuffle(spark, tmp_path):
    rows = [*make_position_rows(), raw_row(store="Kiosk")]
    master_rows = [("Kiosk", "Hill")] * 16
    data_dir = write_tables(tmp_path, raw_positions=rows, outlet_category=master_rows)
    with settings(spark, {TASK_ROWS_SETTING: 250}), track_shuffled_rows(
        spark
    ) as counts:
        assert queries.silver_resolved(spark, data_dir).count() == 4016
    assert sum(count >= 4000 for count in counts) == 2


def test_series_is_sliced_when_join_fanout_exceeds_task_row_limit(spark):
    raw_df = table(spark, "raw_positions", make_position_rows(stores=1, skus=1))
    masters = make_masters(spark, outlet_category=[("Store 0", "Hill")] * 16)
    with settings(spark, {TASK_ROWS_SETTING: 250}):
        sliced_df = resolve_raw(raw_df, masters)
    assert "_slice" in get_executed_plan(sliced_df.select("adc_7_days"))
    assert_same_rows(sliced_df, resolve_raw(raw_df, masters))
