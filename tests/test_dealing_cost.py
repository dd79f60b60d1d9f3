"""Tests for row co-location during deduplication, which determines how well rows compress."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcover.models.bronze import build_bronze_clustered
from shelfcover.operators.dealing import PARTITION_ROWS_SETTING
from shelfcover.session import settings
from shelfcover.sources.tables import MONTHLY
from tests.support import make_position_rows, raw_row, table


@pytest.mark.parametrize("filed", [False, True])
def test_only_large_stores_are_split_across_tasks(spark, filed):
    rows = [
        *make_position_rows(days=2),
        *(raw_row(1, "Depot", sku) for sku in range(1200)),
    ]
    partition_label = MONTHLY.label() if filed else None
    with settings(spark, {PARTITION_ROWS_SETTING: 400}):
        bronze_df = build_bronze_clustered(
            table(spark, "raw_positions", rows), partition_label
        )
    assignments = bronze_df.select(
        spark_partition_id().alias("task"), "store_name"
    ).toPandas()
    task_counts = assignments.groupby("store_name").task.nunique()
    assert (
        len(assignments) == 1600
        and task_counts.pop("Depot") >= 4
        and set(task_counts) == {1}
    )
