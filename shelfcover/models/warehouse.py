"""Storage locations (`<root>/<layer>/<table>`) and catalog names of the eight warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfcover.functions.dates import date_from_key
from shelfcover.models.bronze import BRONZE_SCHEMA
from shelfcover.operators.merge import union_all
from shelfcover.sources.builds import BlueGreenTable
from shelfcover.sources.storage import Location, create_scratch_folder
from shelfcover.sources.tables import SINGLE_PARTITION, by_period

LAYERS = {
    "bronze": "bronze",
    "silver_resolved": "silver",
    "silver_main": "silver",
    "fact_item_balance": "gold",
    "dim_date": "gold",
    "dim_store": "gold",
    "dim_product": "gold",
    "inventory_summary": "gold",
}
DIMENSIONS = ("dim_date", "dim_store", "dim_product")
STAR_TABLES = ("fact_item_balance", *DIMENSIONS)
GOLD_TABLES = (*STAR_TABLES, "inventory_summary")

# Monthly partitions mean fewer files for full builds; daily ones minimize rewrites on update.
PERIODS = ("month", "day")


@dataclass(frozen=True)
class Warehouse:
    """Warehouse tables keyed by name. All but the dimensions are partitioned by business date."""

    root: Location
    tables: Mapping[str, BlueGreenTable]

    @classmethod
    def at(
        cls, root: Location, period: str | None = None, namespace: str | None = None
    ) -> Warehouse:
        """Open the warehouse tables under `root`.

        Args:
            period: partition granularity, one of `PERIODS`. Defaults to the stored granularity, or
                month. A table stored at another granularity can be rebuilt but not read or merged.
            namespace: if given, register the tables in the session catalog under this namespace,
                substituting `{layer}`. For example, "{layer}" gives `gold.inventory_summary`.
        """
        stored_period = (
            BlueGreenTable(root / "bronze" / "bronze", SINGLE_PARTITION)
            .notes()
            .get("layout")
        )
        period = period or stored_period or PERIODS[0]
        layouts = dict.fromkeys(LAYERS, by_period(period)) | dict.fromkeys(
            DIMENSIONS, SINGLE_PARTITION
        )
        layouts["fact_item_balance"] = by_period(
            period, partial(date_from_key, "date_key")
        )

        def make_table(name: str, layer: str) -> BlueGreenTable:
            qualified_name = (
                namespace and f"{_create_namespace(namespace, root, layer)}.{name}"
            )
            return BlueGreenTable(
                root / layer / name, layouts[name], name=qualified_name
            )

        tables = {name: make_table(name, layer) for name, layer in LAYERS.items()}
        tables["bronze"] = replace(
            tables["bronze"], schema=BRONZE_SCHEMA, tracked="load_dt"
        )
        for table in tables.values():
            table.publish()
        return cls(root, tables)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str | None = None,
        period: str | None = None,
        namespace: str | None = None,
    ) -> Warehouse:
        """Open the warehouse at `path`, or create one in scratch space if no path is given."""
        return cls.at(
            Location(spark, path) if path else create_scratch_folder(spark),
            period,
            namespace,
        )

    @property
    def bronze(self) -> BlueGreenTable:
        """The bronze table."""
        return self.tables["bronze"]

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.tables[name].read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        self.tables[name].overwrite(df)
        return self.read(name)

    def describe(self) -> DataFrame:
        """Return each table's layer, row count and column count."""
        table_dfs = {name: self.read(name) for name in self.tables}
        return union_all(
            df.agg(
                lit(name).alias("table_name"),
                lit(LAYERS[name]).alias("layer"),
                count("*").alias("row_count"),
                lit(len(df.columns)).alias("column_count"),
            )
            for name, df in table_dfs.items()
        )


def _create_namespace(pattern: str, root: Location, layer: str) -> str:
    name = pattern.format(layer=layer)
    path = (root / layer).path
    root.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {{path}}", path=path)
    return name
