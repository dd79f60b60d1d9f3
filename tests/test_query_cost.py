"""Tests for the shuffle and task counts of the built-in models and audits."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcover import session
from shelfcover.models.views import Views
from tests.support import make_position_rows, write_tables


@pytest.fixture(scope="module")
def views(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many")
    return Views(spark, write_tables(data_dir, raw_positions=make_position_rows()))


def test_silver_view_partition_count_scales_with_raw_size(spark, views):
    with session.settings(spark, {"spark.shelfcover.dealtRows": 250}):
        main_df = Views(spark, views.sources.folder).main
    partition_ids = (
        main_df.select(spark_partition_id().alias("task"), "adc_7_days").toPandas().task
    )
    assert (len(partition_ids), partition_ids.nunique()) == (4000, 16)
