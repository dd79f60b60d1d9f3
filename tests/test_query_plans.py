"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, rand, spark_partition_id, when

from shelfcover.cli import discover_queries
from shelfcover.models.masters import Masters
from shelfcover.models.silver import with_consumption
from shelfcover.models.views import Views
from shelfcover.operators.merge import null_safe_join
from shelfcover.operators.ordered import with_preceding_aggregates
from shelfcover.operators.sizing import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from shelfcover.session import settings
from tests.support import get_executed_plan, march, table

QUERIES = discover_queries()

# Disable broadcast joins and lower the AQE thresholds so a few kilobytes count as partition skew.
SMALL_CLUSTER_SETTINGS = {
    BROADCAST_BYTES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def hot_store(spark):
    """Return a skewed DataFrame in which one store has half of the rows."""
    store = when(col("id") < 50_000, floor(col("id") / 50).cast("string")).otherwise(
        "0"
    )
    return spark.range(100_000, numPartitions=8).select(
        store.alias("store_name"), rand(1), "id"
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("balance_reconciliation", 2),
        ("calendar_day_consumption", 2),
        ("dead_stock", 2),
        ("lost_sales", 2),
        ("moving_average_cost", 2),
        ("restatement_changes", 2),
        ("sales_outliers", 2),
        ("stock_ageing", 2),
    ],
)
def test_number_of_shuffles(spark, dirty_dir, name, shuffles):
    plan = get_executed_plan(QUERIES[name](spark, dirty_dir))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|SinglePartition", plan)


def test_bronze_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, dirty_dir
):
    plan = get_executed_plan(Views(spark, dirty_dir).bronze.select("sales_qty"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    scan_columns = re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    assert (
        "sales_qty" in scan_columns
        and "activity" not in scan_columns
        and "sales_cost" not in scan_columns
    )


def test_silver_shuffles_once_for_deduplication_and_once_for_series_windows(
    spark, dirty_dir
):
    plan = get_executed_plan(Views(spark, dirty_dir).main)
    assert len(re.findall(r"Exchange hashpartitioning\(.*store_name", plan)) == 2
    assert plan.count("BroadcastHashJoin") == 3


def test_skew_join_applies_between_aggregate_and_window(spark, hot_store):
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        joined_df = null_safe_join(
            hot_store, hot_store.groupBy("store_name").count(), ["store_name"]
        )
        windowed_df = joined_df.withColumn(
            "n", F.max("count").over(Window.partitionBy("store_name", "id"))
        )
        assert "skew=true" in get_executed_plan(windowed_df)


def test_skew_join_applies_when_master_tables_are_too_large_to_broadcast(
    spark, hot_store
):
    master_rows = {"outlet_category": [("0", "Hill")], "freezer_capacity": [("0", 1.0)]}
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        masters = Masters(
            {name: table(spark, name, rows) for name, rows in master_rows.items()}, True
        )
        plan = get_executed_plan(masters.attach(hot_store))
    assert "skew=true" in plan and "Broadcast" not in plan


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.select(spark_partition_id().alias("task"), "*").toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("first_sku", [0, 10**17])
def test_rolling_average_splits_large_single_day_series_across_partitions(
    spark, hot_store, first_sku
):
    constants = {
        "item_name": lit("Peas"),
        "business_date": lit(march(1)),
        "sales_qty": lit(1.0),
    }
    positions = hot_store.withColumn("sku", col("id") + first_sku).withColumns(
        constants
    )
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        assert largest_partition_share(with_consumption(positions)) > 0.5
        with settings(spark, {TASK_ROWS_SETTING: 10_000}):
            assert largest_partition_share(with_consumption(positions)) < 0.1


def test_ranking_splits_large_group_across_partitions(spark, hot_store):
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        ranked_df = with_preceding_aggregates(
            hot_store, ["store_name"], ["id"], {"before": (F.sum, lit(1))}
        )
        assert largest_partition_share(ranked_df) < 0.2
