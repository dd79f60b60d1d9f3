"""Tests that streaming results match batch builds regardless of arrival order or interruptions."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from shelfcover.models.masters import Masters
from shelfcover.models.views import Views
from shelfcover.models.warehouse import Warehouse
from shelfcover.sources.catalog import Sources
from shelfcover.sources.tables import PartitionedTable
from shelfcover.streaming import positions
from shelfcover.streaming.calls import (
    STATE_PARTITIONS,
    CallMonitor,
    count_failures_per_minute,
)
from shelfcover.streaming.control import run_available_now, watch
from shelfcover.streaming.positions import LiveAlerts, LiveBronze, LiveStoreTotals
from tests.compare import assert_same_rows
from tests.support import march, noon, raw_row, table, values, write_file


@pytest.fixture
def deliver(spark, root):
    """Return a helper that lands raw rows, runs a live table's stream to completion and reads it."""

    def ingest(live_table, rows):
        batch_df = (
            table(spark, "raw_positions", rows) if isinstance(rows, list) else rows
        )
        batch_df.write.parquet((root / "inbox").path, mode="append")
        run_available_now(
            live_table.follow(watch(root / "inbox", "raw_positions")),
            root / "checkpoint",
        )
        return live_table.read()

    return ingest


def test_file_stream_does_not_skip_old_files(root):
    processed_ids = []
    for age in (0, 30):
        write_file(root / "inbox", f"{age}.parquet", age_days=age, call_id=[age])
        writer = watch(root / "inbox", "activity_pages").writeStream
        job = writer.foreachBatch(
            lambda batch_df, _: processed_ids.extend(values(batch_df, "call_id"))
        )
        run_available_now(job, root / "checkpoint")
    assert processed_ids == [0, 30]


def test_live_bronze_matches_batch_build(spark, root, dirty_dir, deliver):
    views = Views(spark, dirty_dir)
    live_table = LiveBronze(Warehouse.at(root).bronze)
    batches = views.raw.randomSplit([1.0, 1.0, 1.0], seed=1)
    for batch_df in [*batches, batches[0]]:
        result_df = deliver(live_table, batch_df)
    assert_same_rows(result_df, views.bronze)


def test_restated_position_replaces_its_contribution_to_totals(root, deliver):
    live_table = LiveStoreTotals(root / "totals")

    def ingest_and_get_totals(*rows):
        return values(
            deliver(live_table, list(rows)),
            "position_count",
            "stockout_count",
            "sales_cost",
        )

    initial_rows = [
        raw_row(sales_cost=10, closing_balance=0),
        raw_row(sku="n/a", sales_cost=1.5),
    ]
    assert ingest_and_get_totals(
        *initial_rows, raw_row(store=None), raw_row(business_date="never")
    ) == [(2, 1, 11.5)]
    assert ingest_and_get_totals(raw_row(sales_cost=4, ingested_at=noon(9))) == [
        (2, 0, 5.5)
    ]
    assert ingest_and_get_totals(raw_row(sales_cost=99, ingested_at=noon(5))) == [
        (2, 0, 5.5)
    ]


def test_partially_written_batch_is_recovered_on_restart(root, deliver, monkeypatch):
    live_table = LiveStoreTotals(root / "totals")
    deliver(live_table, [raw_row(day, sales_cost=1) for day in (1, 2)])
    original_overwrite = PartitionedTable.overwrite_partitions

    def truncate_partitions_and_fail(self, df, labels):
        original_overwrite(self, df.limit(0), labels)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            PartitionedTable, "overwrite_partitions", truncate_partitions_and_fail
        )
        deliver(live_table, [raw_row(day, sku=2, sales_cost=2) for day in (1, 2)])
    assert values(deliver(live_table, []), "sales_cost") == [3, 3]


def test_alerts_are_raised_and_cleared(spark, root, deliver):
    master_rows = [("North", "Remote Region"), ("North", "Metro Region")]
    regions = table(spark, "outlet_category", master_rows)
    live_table = LiveAlerts(
        root / "alerts", Masters({"outlet_category": regions}, unique=True)
    )

    def ingest_and_get_alerts(*rows):
        return values(deliver(live_table, list(rows)), "business_date", "cover_days")

    week_rows = [raw_row(day, sales_qty=2, closing_balance=10) for day in range(2, 9)]
    assert ingest_and_get_alerts(*week_rows) == [(march(8), 5)]
    assert ingest_and_get_alerts(raw_row(1, sales_qty=0, closing_balance=900)) == [
        (march(8), 5)
    ]
    assert ingest_and_get_alerts(raw_row(2, sales_qty=1, ingested_at=noon(9))) == []
    assert ingest_and_get_alerts(raw_row(9, sales_qty=2, closing_balance=-2)) == [
        (march(9), -1)
    ]


def test_single_row_batch_reranks_only_its_store_sku_and_appends_one_row(
    spark, root, deliver, monkeypatch
):
    regions = table(spark, "outlet_category", [("North", "Metro Region")])
    live_table = LiveAlerts(
        root / "live", Masters({"outlet_category": regions}, unique=True)
    )
    measures = {"sales_qty": 2, "closing_balance": 1}
    deliver(
        live_table,
        [raw_row(day, sku=sku, **measures) for day in range(1, 9) for sku in range(50)],
    )

    def read_state():
        return spark.read.parquet((root / "live" / "positions").path)

    ranked_counts = []
    original_rank = positions._averaged_copies
    original_files = set(read_state().inputFiles())

    def count_and_rank(df):
        ranked_counts.append(df.count())
        return original_rank(df)

    monkeypatch.setattr(positions, "_averaged_copies", count_and_rank)
    assert (
        deliver(
            live_table, [raw_row(9, sku=3, sales_qty=2, closing_balance=99)]
        ).count()
        == 49
    )
    assert (
        ranked_counts == [8]
        and read_state().count() == 351
        and original_files < set(read_state().inputFiles())
    )

    live_table.absorb(table(spark, "raw_positions", []), batch_no=15)
    assert (read_state().count(), live_table.read().count()) == (350, 49)


def test_late_arriving_calls_are_counted_exactly_once(spark, root, dirty_dir):
    calls = Sources(spark, dirty_dir).read("activity_pages")
    monitor = CallMonitor(root / "minutes")
    for batch_df in [*calls.randomSplit([1.0, 1.0], seed=1), calls.limit(0)]:
        batch_df.write.parquet((root / "inbox").path, mode="append")
        job = monitor.follow(
            watch(root / "inbox", "activity_pages", max_bytes_per_batch=1)
        )
        run_available_now(job, root / "checkpoint", STATE_PARTITIONS)
    assert_same_rows(monitor.read(), count_failures_per_minute(calls))
    assert monitor.read().agg(F.sum("call_count")).first()[0] == calls.count()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_each_failed_call_has_exactly_one_failure_type(spark):
    responses = [
        (200, "{}"),
        (200, "null"),
        (200, "[]"),
        (200, None),
        (429, ""),
        (500, "{}"),
    ]
    calls = [
        {"called_at": noon(1), "http_status": status, "body": body}
        for status, body in responses
    ]
    counts_df = count_failures_per_minute(
        table(spark, "activity_pages", [*calls, {"called_at": noon(1)}])
    )
    assert counts_df.first()[1:] == (noon(1), 7, 1, 1, 1, 2, 5 / 7)
