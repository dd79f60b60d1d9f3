"""Live monitoring of the extract: calls, throttling and errors per run and minute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from shelfcover.extract.fetch import is_page_body
from shelfcover.operators.merge import upsert
from shelfcover.sources.service import HTTP_OK, HTTP_THROTTLED
from shelfcover.sources.storage import Location
from shelfcover.sources.tables import PartitionedTable, by_period

# Calls are pre-aggregated map-side, so only one row per run and minute reaches the state store.
STATE_PARTITIONS = 2

_KEY = ("run_id", "window_start")
_SCHEMA = (
    "run_id bigint, window_start timestamp_ntz, call_count bigint, throttled_count bigint, "
    "unanswered_count bigint, error_count bigint, bad_body_count bigint, failure_share double"
)


def count_failures_per_minute(calls_df: DataFrame) -> DataFrame:
    """Count calls and failures by type per run and one-minute window, in batch or streaming."""
    status = col("http_status")
    failure_conditions = {
        "throttled_count": status == HTTP_THROTTLED,
        "unanswered_count": status.isNull(),
        "error_count": ~status.isin(HTTP_OK, HTTP_THROTTLED),
        "bad_body_count": (status == HTTP_OK) & ~is_page_body(col("body")),
    }
    return (
        calls_df.groupBy(
            "run_id", window("called_at", "1 minute")["start"].alias("window_start")
        )
        .agg(
            count("*").alias("call_count"),
            *[
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
        )
        .withColumn(
            "failure_share", sum(map(col, failure_conditions)) / col("call_count")
        )
    )


class CallMonitor:
    """Maintains a table of `count_failures_per_minute` metrics from a stream of calls.

    There is no watermark, so late calls are still counted. Start the job with `STATE_PARTITIONS`.
    """

    def __init__(self, location: Location) -> None:
        partitioning = by_period("day", lambda: col("window_start"))
        self._minutes = PartitionedTable(location, partitioning, _SCHEMA)

    def follow(self, calls_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates this table from a stream of calls."""
        writer = count_failures_per_minute(calls_df).writeStream.outputMode("update")
        return writer.foreachBatch(lambda batch_df, _: self._store(batch_df))

    def read(self) -> DataFrame:
        """Read the table as of the latest micro-batch."""
        return self._minutes.read()

    def _store(self, batch_df: DataFrame) -> None:
        """Upsert a micro-batch. Rows hold running totals per minute, so replays are idempotent."""
        batch_df.persist()
        try:
            self._minutes.recover()
            affected_partitions = self._minutes.labels_of(batch_df)
            self._minutes.replace(
                upsert(self._minutes.read(affected_partitions), batch_df, _KEY),
                affected_partitions,
            )
        finally:
            batch_df.unpersist()
