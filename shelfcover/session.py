"""Spark session setup for the CLI and tests. The library itself runs in any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Position rows are wide, and the JVM never JIT-compiles generated methods above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One daily run generates several times as many classes as the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A date-partitioned table has a thousand small directories, too many for a listing task each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.ui.enabled": "false",
}

# A position takes about 20 bytes in Parquet, 80 in a shuffle and 600 in a sort. Spark sizes tasks
# by the first two, so its defaults leave each task with gigabytes to sort.
_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.files.openCostInBytes": 256 * 2**10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_ROWS = 500_000

_sharing = Lock()
_shared_contexts: dict[SparkSession, tuple[int, ExitStack]] = {}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master and resources are left to `spark-submit` or `overrides`."""
    conf = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("shelfcover").config(map=conf).getOrCreate()


@contextmanager
def settings(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession, row_count: int = 0) -> Iterator[None]:
    """Temporarily cap partition sizes so each task can sort its positions in memory.

    Shuffles get enough partitions for `row_count` rows. Stricter existing settings are kept.
    Contexts may nest or overlap across threads; the last to exit restores the session config.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _sharing:
        overrides = {
            key: min(max_bytes, parse_bytes(spark.conf.get(key, str(max_bytes))))
            for key, max_bytes in _TASK_BYTES.items()
        }
        num_partitions = int(
            spark.conf.get(_INITIAL_PARTITIONS, None) or get_shuffle_partitions(spark)
        )
        if row_count // _PARTITION_ROWS > num_partitions:
            overrides[_INITIAL_PARTITIONS] = row_count // _PARTITION_ROWS
        ref_count, exit_stack = _shared_contexts.get(spark) or (0, ExitStack())
        exit_stack.enter_context(settings(spark, overrides))
        _shared_contexts[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _sharing:
            ref_count, exit_stack = _shared_contexts.pop(spark)
            if ref_count > 1:
                _shared_contexts[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def clone_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a case-sensitive clone of the session, where `sku` and `SKU` are distinct columns."""
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    clone.conf.set("spark.sql.caseSensitive", True)
    return clone


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
