"""Tests for shuffle volume and task sizing in a full build."""

from pyspark.sql.functions import spark_partition_id

from shelfcover.models.bronze import build_bronze_clustered, build_bronze
from shelfcover.models.views import Views
from shelfcover.operators.dealing import PARTITION_ROWS_SETTING
from shelfcover.operators.sizing import TASK_ROWS_SETTING
from shelfcover.session import settings, small_tasks
from shelfcover.sources.tables import DAILY, MONTHLY
from tests.support import (
    make_position_rows,
    raw_row,
    track_shuffled_rows,
    table,
    values,
)


def test_rows_per_task_stay_bounded(spark):
    with settings(spark, {PARTITION_ROWS_SETTING: 250}):
        bronze_df = build_bronze_clustered(
            table(spark, "raw_positions", make_position_rows()), DAILY.label()
        )
    assignments = bronze_df.select(
        spark_partition_id().alias("task"), "business_date"
    ).toPandas()
    dates_by_task = assignments.groupby("task").business_date
    assert (
        len(assignments) == 4000
        and dates_by_task.size().max() < 320
        and dates_by_task.nunique().max() <= 3
    )


def test_small_partitions_are_distributed_across_tasks(spark):
    rows = [*make_position_rows(days=10), *(raw_row(-day) for day in range(200))]
    bronze_df = build_bronze_clustered(
        table(spark, "raw_positions", rows), DAILY.label()
    )
    assignments = bronze_df.select(
        spark_partition_id().alias("task"), "business_date"
    ).toPandas()
    assert assignments.groupby("task").business_date.nunique().max() < 110


def test_hot_key_is_deduplicated_before_repartitioning(spark):
    rows = [
        raw_row(1, None, None, business_date=None, sales_qty=n) for n in range(2000)
    ]
    raw_df = table(spark, "raw_positions", [*rows, raw_row(2, sales_qty=5)])
    with settings(spark, {TASK_ROWS_SETTING: 100}), track_shuffled_rows(
        spark
    ) as shuffle_counts:
        actual = build_bronze_clustered(raw_df, MONTHLY.label()).collect()
    assert max(shuffle_counts) < 200
    assert len(actual) == 2 and set(actual) == set(build_bronze(raw_df).collect())


def test_small_tasks_config_persists_until_last_context_exits(spark):
    original_conf = spark.conf.getAll
    first = small_tasks(spark)
    second = small_tasks(spark, 10**9)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(8 * 2**20)
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "2000"
        )
    assert spark.conf.getAll == original_conf


def test_clustered_bronze_codegen_fits_jit_method_size_limit(spark, dirty_dir, capsys):
    bronze_df = build_bronze_clustered(Views(spark, dirty_dir).raw, MONTHLY.label())
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        bronze_df.explain("codegen")
    _, *parts = capsys.readouterr().out.split("maxMethodCodeSize:")
    method_sizes = [int(part.partition(";")[0]) for part in parts]
    assert 0 < min(method_sizes) and max(method_sizes) <= 8000
