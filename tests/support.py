"""Helpers for building small test datasets and inspecting Spark execution."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcover.models.bronze import build_bronze
from shelfcover.models.masters import SHEETS, Masters
from shelfcover.schema import POSITION_COLUMNS, text_schema
from shelfcover.session import build_session
from shelfcover.sources.catalog import SCHEMAS
from shelfcover.sources.storage import Location

_LANDING_SCHEMA = (
    f"row_id bigint, {text_schema('source_file', *POSITION_COLUMNS, 'lot_code')}"
)
_ALL_SCHEMAS = {**SCHEMAS, "landing_rows": _LANDING_SCHEMA}
_row_ids = count(1)


def local_session() -> SparkSession:
    """Build a local session whose Python workers can import the library and the tests."""
    return build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        }
    )


def march(day: int) -> date:
    """Return the given day of March 2025; 0 and below count back from the end of February."""
    return date(2025, 2, 28) + timedelta(day)


def raw_row(
    day: int = 1, store: str | None = "North", sku: Any = 1, **overrides: Any
) -> dict:
    """Build a raw row from a March day's source file, ingested at noon the next day."""
    row = {
        "row_id": next(_row_ids),
        "source_file": f"daily/business_date={march(day)}.parquet",
        "load_dt": march(day),
        "ingested_at": noon(day + 1),
        "business_date": march(day),
        "store_name": store,
        "store_code": "S1",
        "sku": sku,
        "item_name": f"Item {sku}",
        **overrides,
    }
    string_fields = {
        name: str(row[name]) for name in POSITION_COLUMNS if row.get(name) is not None
    }
    return row | string_fields


def noon(day: int) -> datetime:
    return datetime.combine(march(day), time(12))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    """Create a source DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), _ALL_SCHEMAS[name])


def make_bronze(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return build_bronze(table(spark, "raw_positions", rows))


def make_masters(spark: SparkSession, **sheets: Iterable[Mapping | tuple]) -> Masters:
    """Build all six master data sheets, leaving unspecified ones empty."""
    return Masters({name: table(spark, name, sheets.get(name, [])) for name in SHEETS})


def write_file(
    directory: Location, name: str, age_days: int = 0, **columns: list
) -> None:
    """Write a Parquet file as an external writer would, backdating its mtime by `age_days`."""
    path = Path(directory.path) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    modified_at = (datetime.now() - timedelta(age_days)).timestamp()
    os.utime(path, (modified_at, modified_at))


def write_tables(directory: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all source tables as Parquet, leaving unspecified ones empty."""
    for name in _ALL_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns in ascending order, nulls first, as tuples (scalars for a single column)."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def make_position_rows(
    stores: int = 20, skus: int = 10, days: int = 20, **overrides: Any
) -> list[dict]:
    """Build one raw row per store, SKU and day, starting on March 1."""
    return [
        raw_row(day, f"Store {store}", sku, sales_qty=day, **overrides)
        for day in range(1, days + 1)
        for store in range(stores)
        for sku in range(skus)
    ]


def track_shuffled_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle write records per stage. The yielded list is populated on exit."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_written_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track rows written to files per stage. The yielded list is populated on exit."""
    return _track_stage_metric(spark, "outputRecords")


@contextmanager
def _track_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            counts.append(
                getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), metric)()
            )


def _to_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(_ALL_SCHEMAS[name]))
    records = [
        dict(zip(schema.names, row, strict=True)) if isinstance(row, tuple) else row
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)
