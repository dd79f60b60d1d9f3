"""Tests that catalog publishing handles schema changes and never replaces an unrelated table."""

from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException

from shelfcover.sources.builds import BlueGreenTable
from shelfcover.sources.tables import SINGLE_PARTITION


@pytest.fixture
def table(spark, root):
    name = f"published_{uuid4().hex}"
    yield BlueGreenTable(root / "table", SINGLE_PARTITION, name=name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_overwrite_with_new_schema_updates_catalog_table(spark, table):
    table.overwrite(spark.sql("SELECT 1 AS sku"), arranged=True)
    first_build = table.read()
    table.overwrite(spark.sql("SELECT 2 AS sku, 'L7' AS lot_code"), arranged=True)
    assert spark.table(table.name).collect() == [(2, "L7")]
    assert first_build.collect() == [(1,)]


def test_overwrite_does_not_replace_unrelated_catalog_table(spark, root, table):
    path = (root / "theirs").make_folder().path
    spark.sql(
        f"CREATE TABLE {table.name} (note string) USING parquet LOCATION {{path}}",
        path=path,
    )
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        table.overwrite(spark.sql("SELECT 1 AS sku"), arranged=True)
    assert spark.table(table.name).columns == ["note"]
