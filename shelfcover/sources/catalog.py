"""Source table schemas, locations and readers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcover.schema import POSITION_COLUMNS, RECORD_FIELDS, text_schema

MASTER_SCHEMAS = {
    "outlet_category": "store_name string, store_region string",
    "item_category": (
        "item_name string, criticality string, frozen_ambient string, case_size double"
    ),
    "item_freezer_volume": "item_name string, frozen_capacity_in_ltr_for_one_unit double",
    "freezer_capacity": "outlet_name string, available_space_in_ltr double",
    "store_master": text_schema(
        "outlet_name", "outlet_type", "field_coach", "area_coach", "city", "state_name"
    ),
    "indent_cycles": "store_name string, last_indent_date date, indent_cycle int",
}

# `landing_rows` is intentionally omitted: it may contain undeclared columns (schema drift).
SCHEMAS = {
    "extract_runs": (
        "run_id bigint, started_at timestamp_ntz, start_date string, end_date string, "
        "days_back int, exclude_today boolean, time_zone string, dry_run boolean"
    ),
    "store_list": "list_pos bigint, store_code string, store_name string",
    "activity_pages": (
        "call_id bigint, run_id bigint, store_code string, business_date date, "
        "called_at timestamp_ntz, page_key string, http_status int, body string"
    ),
    "position_records": (
        f"record_id bigint, {text_schema('store_code', 'business_date', *RECORD_FIELDS)}, "
        "activities array<struct<type: string, quantity: string, cost: string>>"
    ),
    "raw_positions": (
        "row_id bigint, source_file string, load_dt date, ingested_at timestamp_ntz, "
        f"{text_schema(*POSITION_COLUMNS, 'extra_fields')}"
    ),
    **MASTER_SCHEMAS,
}


@dataclass(frozen=True)
class Sources:
    """Reader for source tables, stored by default at `<folder>/<name>.parquet`.

    `locations` overrides the location per table with another Parquet path, a `.csv` path such as
    a spreadsheet export, or `table:<identifier>` for a table in the session catalog.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a source table, applying its declared schema if it has one."""
        location = self.locations.get(name, f"{self.folder}/{name}.parquet")
        reader = self.spark.read
        schema = SCHEMAS.get(name)
        if location.startswith("table:"):
            return _cast_to_schema(
                reader.table(location.removeprefix("table:")), schema
            )
        if location.endswith(".csv"):
            return _cast_to_schema(
                reader.csv(location, header=True, multiLine=True, escape='"'), schema
            )
        if schema is None:
            return reader.parquet(location, mergeSchema=True)
        return reader.schema(schema).parquet(location)

    def masters(self, *names: str) -> dict[str, DataFrame]:
        """Read the named master tables, or all six by default."""
        return {name: self.read(name) for name in names or MASTER_SCHEMAS}


def _cast_to_schema(df: DataFrame, schema: str | None) -> DataFrame:
    """Select the schema's columns by name and cast them. Values that fail to cast become null."""
    if schema is None:
        return df
    return df.select(
        [df[f.name].try_cast(f.dataType) for f in StructType.fromDDL(schema)]
    )
