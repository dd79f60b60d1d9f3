"""Type 2 slowly changing dimensions (SCD) for SKUs and store codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lag, lead, row_number, struct

from shelfcover.functions.text import normalize_store_code, surrogate_key
from shelfcover.models.masters import Masters
from shelfcover.models.silver import filter_valid_stores
from shelfcover.models.star import STORE_ATTRIBUTES
from shelfcover.operators.ranking import first_per_key, nulls_last


def build_product_history(bronze: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each SKU's name, category and unit."""
    return _build_validity_periods(
        bronze, "sku", ("item_name", "category", "measuring_unit")
    )


def build_store_history(bronze: DataFrame, masters: Masters) -> DataFrame:
    """Build the SCD Type 2 name history of each store code, with current attributes from `masters`.

    Rows with an empty code, an empty name or a non-store name are excluded.
    """
    normalized = filter_valid_stores(bronze).withColumn(
        "store_code", normalize_store_code("store_code")
    )
    valid_positions = normalized.filter(
        (col("store_code") != "") & (col("store_name") != "")
    )
    store_key = surrogate_key("store_name").cast("string").alias("store_key")
    return masters.attach(
        _build_validity_periods(valid_positions, "store_code", ["store_name"])
    ).select(
        "store_code",
        "version_no",
        store_key,
        *STORE_ATTRIBUTES,
        "valid_from",
        "valid_to",
        "is_current",
    )


def _build_validity_periods(
    positions: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build validity periods per key from each day's most frequent combination of `tracked_columns`.

    `valid_to` is exclusive, and null for the current period.
    """
    daily_key = [key, "business_date"]
    value_counts = (
        positions.dropna(subset=daily_key).groupBy(*daily_key, *tracked_columns).count()
    )
    daily_modes = first_per_key(
        value_counts, daily_key, [desc("count"), *nulls_last(tracked_columns)]
    )

    date_window = Window.partitionBy(key).orderBy("business_date")
    attributes = struct(*tracked_columns)
    is_change = ~attributes.eqNullSafe(lag(attributes).over(date_window))
    return (
        daily_modes.withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            key,
            row_number().over(date_window).alias("version_no"),
            *tracked_columns,
            col("business_date").alias("valid_from"),
            lead("business_date").over(date_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
