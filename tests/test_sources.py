"""Tests for table storage, the landing folder, the raw layer and source table locations."""

from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error
from shelfcover.session import settings
from shelfcover.sources.builds import BlueGreenTable
from shelfcover.sources.catalog import Sources
from shelfcover.sources.storage import (
    Location,
    ScratchSpace,
    create_literal_df,
    materialize,
    create_scratch_folder,
)
from shelfcover.sources.tables import DAILY, PartitionedTable, UnfinishedWrite
from tests.support import march, table, values

SCHEMA = "business_date date, note string"


def notes(spark, note, *days):
    return create_literal_df(
        spark, [(day and march(day), note) for day in days], SCHEMA
    )


def labels(*days):
    return [str(march(day)) for day in days]


def test_replace_changes_only_specified_partitions(spark, root):
    target = PartitionedTable(root, DAILY, SCHEMA)
    target.overwrite(notes(spark, "old", None, 1, 2, 3))
    original_files = target.read(labels(1)).inputFiles()
    target.replace(notes(spark, "new", 1, 2, 5), labels(2, 3, 4))
    expected = [(None, "old"), (march(1), "old"), (march(2), "new")]
    assert values(target.read(), "business_date", "note") == expected
    assert target.read(labels(1)).inputFiles() == original_files
    assert (root / "_pending").names() == []


def test_interrupted_replace_blocks_reads_until_recovered(spark, root, monkeypatch):
    target = PartitionedTable(root, DAILY, SCHEMA)
    target.overwrite(notes(spark, "old", 1, 2))
    original_overwrite = PartitionedTable.overwrite_partitions

    def truncate_partition_and_fail(self, df, _):
        original_overwrite(self, df.limit(0), labels(1))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            PartitionedTable, "overwrite_partitions", truncate_partition_and_fail
        )
        target.replace(target.read().union(notes(spark, "new", 2)), labels(1, 2))
    with pytest.raises(UnfinishedWrite):
        target.read()
    target.recover()
    assert values(target.read(), "note") == ["new", "old", "old"]

    target.replace(notes(spark, "newer", 2), labels(2))
    target.recover()
    assert values(target.read(), "note") == ["newer", "old"]


def test_partially_deleted_staging_data_is_not_reapplied(spark, root, monkeypatch):
    target = PartitionedTable(root, DAILY, SCHEMA)
    staging_dir = root / "_pending" / "kept"
    monkeypatch.setattr(Location, "work_folder", lambda _: nullcontext(staging_dir))
    target.replace(notes(spark, "new", 1), labels(1))
    for file in sorted(
        path for path in Path(staging_dir.path).rglob("*") if path.is_file()
    ):
        file.unlink()
        target.require_finished()


def test_replace_leaves_table_unchanged_when_input_query_fails(spark, root):
    target = PartitionedTable(root, DAILY, SCHEMA)
    target.overwrite(notes(spark, "old", 1))
    failing_df = target.read().withColumn(
        "note", raise_error("no such note").cast("string")
    )
    with pytest.raises(Exception, match="no such note"):
        target.replace(failing_df, labels(1))
    assert values(target.read(), "note") == ["old"]


@pytest.mark.parametrize("schema", [SCHEMA, None])
def test_empty_table_preserves_schema(spark, root, schema):
    target = BlueGreenTable(root, DAILY, schema)
    target.overwrite(notes(spark, "none"))
    for df in (target.read(), target.read(labels(1))):
        assert (df.columns, df.count()) == (["business_date", "note"], 0)
    assert target.is_built()


def test_catalog_table_serves_last_successful_build_after_failures(spark, root):
    target = BlueGreenTable(root, DAILY, name="published_notes")
    target.overwrite(notes(spark, "old", 1, 2))
    for _ in range(2):
        with pytest.raises(Exception, match="no such note"):
            target.overwrite(target.read().filter(raise_error("no such note").isNull()))
        assert values(spark.table("published_notes"), "note") == ["old", "old"]
    target.overwrite(notes(spark, "new", 1, 3))
    target.replace(notes(spark, "newer", 3), labels(3))
    published_df = spark.sql("SELECT * FROM published_notes")
    assert sorted(published_df.collect()) == [(march(1), "new"), (march(3), "newer")]
    spark.sql("DROP TABLE published_notes")
    assert target.read().count() == 2


def test_tracked_max_date_is_updated_after_replace_and_recovery(
    spark, root, monkeypatch
):
    target = BlueGreenTable(root, DAILY, SCHEMA, tracked="business_date")
    target.overwrite(notes(spark, "old", None, 1, 2, 3))
    target.replace(notes(spark, "none"), labels(3))
    assert target.greatest() == march(2)

    def interrupt_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "overwrite_partitions", interrupt_write)
        target.replace(notes(spark, "none"), labels(2))
    target.recover()
    assert target.greatest() == march(1)


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        spark.conf, "get", {"spark.checkpoint.dir": tmp_path.as_uri()}.get
    )
    with ScratchSpace(spark) as scratch:
        state = scratch.store(spark.range(3))
        for _ in range(2):
            state = scratch.advance(state, state.withColumn("id", col("id") + 1))
            assert len(list(tmp_path.rglob("_SUCCESS"))) == 1
        result = materialize(state)
    assert values(result, "id") == [2, 3, 4] and len(list(tmp_path.iterdir())) == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors can reach"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_overwrite_replaces_entire_table_in_dynamic_partition_overwrite_mode(
    spark, root
):
    target = PartitionedTable(root, DAILY, SCHEMA)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        target.overwrite(notes(spark, "old", 1))
        target.overwrite(notes(spark, "new", 2))
    assert values(target.read(), "note") == ["new"]


def test_master_tables_load_from_csv_or_catalog(spark, tmp_path):
    (tmp_path / "cycles.csv").write_text(
        'indent_cycle,store_name,last_indent_date\n7,"North, ""Old""",2025-03-01\n#REF!,South,\n'
    )
    table(spark, "outlet_category", [("North", "Hill")]).createOrReplaceTempView(
        "regions"
    )
    locations = {
        "indent_cycles": str(tmp_path / "cycles.csv"),
        "outlet_category": "table:regions",
    }
    masters = Sources(spark, str(tmp_path), locations).masters(*locations)
    cycles = masters["indent_cycles"].collect()
    assert cycles == [('North, "Old"', march(1), 7), ("South", None, None)]
    assert values(masters["outlet_category"], "store_name", "store_region") == [
        ("North", "Hill")
    ]
