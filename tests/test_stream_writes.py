"""Tests that a micro-batch writes each affected month once and loses no rows if interrupted."""

import pytest

from shelfcover.models.warehouse import Warehouse
from shelfcover.sources.storage import Location
from shelfcover.sources.tables import MONTHLY, PartitionedTable, UnfinishedWrite
from shelfcover.streaming.positions import LiveBronze
from tests.support import make_position_rows, raw_row, table, values, track_written_rows


def test_upsert_writes_unchanged_positions_once(spark, root):
    live_table = LiveBronze(Warehouse.at(root).bronze)
    live_table.absorb(table(spark, "raw_positions", make_position_rows()))
    correction = raw_row(3, "Store 1", sales_qty=99, load_dt=None)
    with track_written_rows(spark) as counts:
        live_table.absorb(table(spark, "raw_positions", [correction]))
    assert 4000 <= sum(counts) < 4100
    assert (
        live_table.read().count() == 4000
        and live_table.read().filter("sales_qty = 99").count() == 1
    )


# File moves, in order: the plan, the marker, two data files for each of two months, the plan again.
@pytest.mark.parametrize("moves_made", [1, 2, 3, 6])
def test_interrupted_file_moves_recover_without_data_loss_or_duplicates(
    spark, root, monkeypatch, moves_made
):
    def make_monthly_df(start, months):
        date_expr = f"make_date(2025, 1 + id % {months}, 1) AS business_date"
        return spark.range(start, start + 12, numPartitions=3).selectExpr(
            "id", date_expr
        )

    target = PartitionedTable(root, MONTHLY)
    original_move = Location.move_to
    completed_moves = []
    target.overwrite(make_monthly_df(0, months=4))

    def move_or_fail(self, destination):
        if len(completed_moves) == moves_made:
            raise InterruptedError
        completed_moves.append(original_move(self, destination))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_fail)
        target.replace(
            make_monthly_df(20, months=2),
            target.labels()[:3],
            arranged=True,
            move_files=True,
        )
    with pytest.raises(UnfinishedWrite):
        target.read()
    target.recover()
    assert values(target.read(), "id") == [3, 7, 11, *range(20, 32)]


def test_replace_with_empty_input_clears_partitions(spark, root):
    df = spark.range(2).selectExpr("id", "make_date(2025, 1 + id, 1) AS business_date")
    target = PartitionedTable(root, MONTHLY)
    target.overwrite(df)
    target.replace(df.limit(0), ["2025-01-01"], move_files=True)
    assert values(target.read(), "id") == [1]
