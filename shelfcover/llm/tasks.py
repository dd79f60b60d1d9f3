"""Run Arrow functions in Spark tasks with bounded memory and disk usage."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from shelfcover.session import settings
from shelfcover.sources.storage import ScratchSpace, create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Intermediate rows can be several megabytes, so use small row groups and frequent size checks.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def staging(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield scratch space for a multi-step job. Storing a step deletes its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    with settings(spark, cleanup_conf), ScratchSpace(
        spark, _PARQUET_OPTIONS
    ) as scratch:
        yield scratch


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply `func` with `mapInArrow`."""
    _ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Ship this library and apply `func` with `applyInArrow`. The caller must bound group sizes."""
    _ship_library(df.sparkSession.sparkContext)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `keys` and apply `func` to each pair, as in `map_groups`."""
    _ship_library(left.sparkSession.sparkContext)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: func(left_group, right_group), schema
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 2**14
) -> Batches:
    """Split batches on row boundaries into slices of at most `max_bytes` of `text` plus one row."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes // max_rows + 1
        )
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        for start, end in pairwise(bounds):
            yield batch.slice(start, end - start)


@cache
def _ship_library(sc: SparkContext) -> None:
    """Make the library importable on executors that don't have it installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in package_dir.rglob("*.py"):
            archive.write(file, file.relative_to(package_dir.parent))
    target = (
        create_scratch_folder(SparkSession.active()) / f"{package_dir.name}-tasks.zip"
    )
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.uri())
