"""Models as unmaterialized views of the source tables, so queries benefit from column pruning."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcover.models.bronze import (
    build_bronze_clustered,
    build_bronze,
    filter_complete_keys,
)
from shelfcover.models.masters import Masters
from shelfcover.models.silver import (
    build_main,
    estimate_max_series_rows,
    filter_valid_stores,
    resolve_positions,
    resolve_raw,
    with_consumption,
)
from shelfcover.sources.catalog import Sources


class Views:
    """Bronze and silver views over the raw history and master sheets in one directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.sources = Sources(spark, data_dir)

    @cached_property
    def raw(self) -> DataFrame:
        """All rows from all loads, as unparsed strings."""
        return self.sources.read("raw_positions")

    @cached_property
    def bronze(self) -> DataFrame:
        """One typed row per date, store name and SKU."""
        return build_bronze(self.raw)

    @cached_property
    def positions(self) -> DataFrame:
        """Bronze rows with a non-null date, store and SKU."""
        return filter_complete_keys(self.bronze)

    @cached_property
    def consumption(self) -> DataFrame:
        """Bronze rows with a non-null store, plus rolling averages but no master attributes."""
        return with_consumption(self.bronze, estimate_max_series_rows(self.raw))

    @cached_property
    def masters(self) -> Masters:
        """All six master sheets, including duplicates."""
        return Masters(self.sources.masters())

    @cached_property
    def resolved(self) -> DataFrame:
        """Bronze enriched with all six master sheets and the rolling averages."""
        return resolve_raw(self.raw, self.masters)

    @cached_property
    def resolved_stores(self) -> DataFrame:
        """`resolved` for valid stores only. Error values are the sheets' most duplicated keys."""
        raw_df = filter_valid_stores(self.raw)
        return resolve_positions(
            build_bronze_clustered(raw_df), self.masters, superset=raw_df
        )

    @cached_property
    def main(self) -> DataFrame:
        """The conformed fact table."""
        return build_main(self.resolved_stores)

    @cached_property
    def wide_main(self) -> DataFrame:
        """`main` for queries that read most columns. Shuffles less, but may scan raw twice."""
        return build_main(resolve_raw(filter_valid_stores(self.raw), self.masters))

    def unique_masters(self, *sheet_names: str) -> Masters:
        """Return the given master sheets (all six by default), deduplicated by name."""
        return Masters(self.sources.masters(*sheet_names), unique=True)
