"""Cost tests for building a day-partitioned mart from month-partitioned bronze."""

from pyspark.sql.functions import spark_partition_id
from shelfcover.models.silver import resolve_positions
from shelfcover.operators.dealing import PARTITION_ROWS_SETTING
from shelfcover.session import settings
from tests.support import make_bronze, make_position_rows, make_masters, raw_row, table


def test_rolling_average_splits_only_large_stores_across_partitions(spark):
    rows = [
        *make_position_rows(days=2),
        *(raw_row(1, "Depot", sku) for sku in range(1200)),
    ]
    with settings(spark, {PARTITION_ROWS_SETTING: 400}):
        resolved_df = resolve_positions(make_bronze(spark, rows), make_masters(spark))
    result_df = resolved_df.select(
        spark_partition_id().alias("task"), "store_name", "adc_7_days"
    )
    partitions_per_store = result_df.toPandas().groupby("store_name").task.nunique()
    assert partitions_per_store.pop("Depot") == 4 and set(partitions_per_store) == {1}
