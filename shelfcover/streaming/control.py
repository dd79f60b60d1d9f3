"""Streaming query lifecycle. Every job is a `DataStreamWriter`, so any trigger can be set on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcover.session import settings, small_tasks
from shelfcover.sources.catalog import SCHEMAS
from shelfcover.sources.storage import Location

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def watch(
    folder: Location, table_name: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the given source table's schema."""
    options = (
        {}
        if max_bytes_per_batch is None
        else {"maxBytesPerTrigger": max_bytes_per_batch}
    )
    return folder.watch(SCHEMAS[table_name], **options)


def start(
    writer: DataStreamWriter, checkpoint: Location, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint.

    Spark fixes the number of state partitions to the session's shuffle partitions on the first
    run, and writes all of them in every micro-batch. Set `state_partitions` if the state is small.
    """
    conf_overrides = {_SHUFFLE_PARTITIONS: state_partitions} if state_partitions else {}
    # A streaming query keeps the session config that it was started with.
    with small_tasks(checkpoint.spark), settings(checkpoint.spark, conf_overrides):
        return writer.start(checkpointLocation=checkpoint.path)


def run_available_now(
    writer: DataStreamWriter, checkpoint: Location, state_partitions: int | None = None
) -> None:
    """Process all currently available data and block until the query terminates."""
    start(
        writer.trigger(availableNow=True), checkpoint, state_partitions
    ).awaitTermination()
