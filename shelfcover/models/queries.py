"""Standalone queries that build each model from a directory of source tables.

The eight warehouse tables are written and read back. They are stored at their standard paths under
`warehouse_dir`, or in scratch space if it is not given.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from shelfcover.models.bronze import parse_keys
from shelfcover.models.masters import MASTER_COLUMNS, Masters, deduplicate_store_master
from shelfcover.models.silver import (
    ADC_SPANS,
    RESOLVED_COLUMNS,
    normalize_product_names,
    estimate_max_series_rows,
    filter_valid_stores,
    with_consumption,
    with_product_key,
    with_store_key,
)
from shelfcover.models.views import Views
from shelfcover.models.warehouse import Warehouse
from shelfcover.policy import DEFAULT_POLICY, Policy
from shelfcover.schema import POSITION_KEY
from shelfcover.snapshot import RUN_DATE, RUN_TIME
from shelfcover.sources.catalog import Sources


def silver_resolved(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich bronze with the six master sheets and the 7- and 28-observation rolling averages."""
    resolved_df = Views(spark, data_dir).resolved.select(*RESOLVED_COLUMNS)
    return Warehouse.open(spark, warehouse_dir).store("silver_resolved", resolved_df)


def silver_main(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the conformed fact table: valid stores only, clean item names and surrogate keys."""
    main_df = Views(spark, data_dir).wide_main
    return Warehouse.open(spark, warehouse_dir).store("silver_main", main_df)


def store_master_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store master to one row per store, preferring a valid city."""
    return deduplicate_store_master(Sources(spark, data_dir).read("store_master"))


def silver_unique_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with every sheet deduplicated by name, so join fan-out can't inflate stock."""
    position_columns = ("item_name", "category", "closing_balance", "sales_qty")
    views = Views(spark, data_dir)
    silver_df = views.unique_masters().attach(views.consumption)
    return silver_df.select(
        *POSITION_KEY, *position_columns, *ADC_SPANS, *MASTER_COLUMNS
    )


def clean_name_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages and join item attributes by normalized name, merging spelling variants."""
    views = Views(spark, data_dir)
    item_sheets = {
        "item_category": normalize_product_names(views.sources.read("item_category"))
    }
    max_series_rows = estimate_max_series_rows(normalize_product_names(views.raw))
    consumption_df = with_consumption(
        normalize_product_names(views.bronze), max_series_rows
    )
    silver_df = Masters(item_sheets, unique=True).attach(consumption_df)
    return silver_df.withColumnRenamed("item_name", "product_name").select(
        *POSITION_KEY,
        "product_name",
        "criticality",
        "case_size",
        "sales_qty",
        *ADC_SPANS,
    )
