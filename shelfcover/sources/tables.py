"""Partitioned tables stored as plain Parquet that any tool can read. Each is single-writer."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, col, lit, pmod, trunc, xxhash64
from pyspark.sql.types import StructType

from shelfcover.concurrency import run_concurrently
from shelfcover.sources.storage import Location, create_empty_df

UNDATED = "undated"

# Manifest of a pending replacement. Exists from when its rows are fully staged until it is applied.
_PLAN_FILE = "plan.json"

# Marker written next to the plan once the old rows are gone and staged files can be moved in.
_OVERWRITTEN = "overwritten"


class UnfinishedWrite(RuntimeError):
    """Raised when a table can't be read because it is partially written or was never written."""


@dataclass(frozen=True)
class Partitioning:
    """Assigns rows to `<name>=<label>` folders by a low-cardinality label: day, month or bucket."""

    name: str
    label: Callable[[], Column]

    def arrange(self, labelled_df: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition is written by one task, a large one by many."""
        return labelled_df.hint("rebalance", self.name)


def by_period(
    period: str, date_col: Callable[[], Column] = lambda: col("business_date")
) -> Partitioning:
    """Partition by `day` or `month`, labelled with its start date (YYYY-MM-DD) or `UNDATED`."""
    period_start = {
        "day": lambda: date_col().cast("date"),
        "month": lambda: trunc(date_col(), "month"),
    }[period]
    return Partitioning(
        period, lambda: coalesce(period_start().cast("string"), lit(UNDATED))
    )


def by_bucket(columns: Collection[str], num_buckets: int) -> Partitioning:
    """Hash-partition on `columns`, with labels from 0 to `num_buckets` - 1."""
    return Partitioning(
        "bucket", lambda: pmod(xxhash64(*columns), num_buckets).cast("string")
    )


DAILY = by_period("day")
MONTHLY = by_period("month")
SINGLE_PARTITION = Partitioning("part", lambda: lit("all"))


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table that supports crash-safe replacement of a set of partitions.

    Spark commits overwritten partitions one by one, so a crash can leave some old, some new and
    possibly one missing. `replace` therefore stages the new rows under `_pending` first, and
    `recover` replays the write. With a declared `schema`, a table not yet written reads as empty.

    Rows are shuffled before writing to limit the number of files per partition. Set `arranged` to
    skip the shuffle when each task already holds rows for only a few partitions.
    """

    location: Location
    partitioning: Partitioning
    schema: StructType | str | None = None
    arranged: bool = False
    compression: str = "zstd"

    def labels(self) -> list[str]:
        """Return the labels of all stored partitions, including empty ones."""
        return list(self._folders())

    def labels_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition labels of the rows in `df`."""
        return sorted(
            row[0] for row in df.select(self.partitioning.label()).distinct().collect()
        )

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        self.require_finished()
        paths = [folder.path for folder in self._folders(labels).values()]
        spark = self.location.spark
        if paths:
            return spark.read.load(
                paths, "parquet", self.schema, recursiveFileLookup=True
            )
        if self.schema is None:
            raise UnfinishedWrite(f"{self.location.path} has not been written")
        return create_empty_df(spark, self.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(df).parquet(self.location.path, mode="append")

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the whole table in place. Skips the shuffle if `df` is `arranged` by date."""
        self._overwrite(self._writer(df, arranged), "static")

    def overwrite_partitions(self, df: DataFrame, labels: Collection[str]) -> None:
        """Overwrite exactly the given partitions in place with the matching rows of `df`.

        A listed partition with no rows is truncated, and rows for other partitions are ignored.
        Use `replace` unless an interrupted write will be retried with the same rows.
        """
        existing_files = [
            (folder, _list_data_files(folder))
            for folder in self._folders(labels).values()
        ]
        self._overwrite(self._writer(self._within(df, labels)), "dynamic")
        # Dynamic partition overwrite skips partitions with no incoming rows, so truncate those.
        stale_folders = [
            folder
            for folder, files in existing_files
            if files and _list_data_files(folder) == files
        ]
        empty_df = create_empty_df(self.location.spark, df.schema)
        truncate_tasks = [
            partial(PartitionedTable(folder, SINGLE_PARTITION).overwrite, empty_df)
            for folder in stale_folders
        ]
        run_concurrently(self.location.spark, *truncate_tasks)

    def replace(
        self,
        df: DataFrame,
        labels: Collection[str],
        arranged: bool = False,
        on_staged: Callable[[], None] | None = None,
        move_files: bool = False,
    ) -> None:
        """Run a crash-safe `overwrite_partitions` by staging `df`, which may read this table.

        `on_staged` is called as soon as `recover` could complete the replacement.

        With `move_files`, which suits large partitions, the rows are staged in the table's layout.
        Only the smallest file of each partition is then rewritten; the others are moved in.
        """
        self.require_finished()
        if not labels:
            return
        with (self.location / "_pending").work_folder() as staging_dir:
            staged_df = self._within(df, labels)
            plan = {"labels": sorted(labels), "schema": df.schema.jsonValue()}
            if move_files:
                staging_table = replace(self, location=staging_dir / "rows")
                staging_table.overwrite(staged_df, arranged)
                plan["first_files"] = {
                    label: _find_smallest_file(folder)
                    for label, folder in staging_table._folders().items()
                }
            else:
                staged_df.write.parquet(
                    (staging_dir / "rows").path, compression=self.compression
                )
            (staging_dir / _PLAN_FILE).publish_text(
                json.dumps(plan | {"arranged": arranged})
            )
            if on_staged:
                on_staged()
            self._apply(staging_dir)

    def recover(self) -> None:
        """Complete any replacement left pending by an interrupted run."""
        for staging_dir in self._unfinished():
            self._apply(staging_dir)

    def require_finished(self) -> None:
        """Raise `UnfinishedWrite` if a replacement is still pending."""
        if self._unfinished():
            raise UnfinishedWrite(
                f"{self.location.path} is half-written; recover it first"
            )

    def _apply(self, staging_dir: Location) -> None:
        plan = json.loads((staging_dir / _PLAN_FILE).read_text())
        reader = self.location.spark.read.schema(StructType.fromJson(plan["schema"]))
        table = replace(self, arranged=plan.get("arranged", False))
        if first_files := plan.get("first_files"):
            staged_folders = replace(self, location=staging_dir / "rows")._folders()
            if not (staging_dir / _OVERWRITTEN).exists():
                paths = [
                    (staged_folders[label] / name).path
                    for label, name in first_files.items()
                ]
                table.overwrite_partitions(reader.parquet(*paths), plan["labels"])
                (staging_dir / _OVERWRITTEN).publish_text("")
            for label, target in self._folders(first_files).items():
                for name in set(_list_data_files(staged_folders[label])) - {
                    first_files[label],
                    *target.names(),
                }:
                    (staged_folders[label] / name).move_to(target / name)
        else:
            table.overwrite_partitions(
                reader.parquet((staging_dir / "rows").path), plan["labels"]
            )
        (staging_dir / _PLAN_FILE).move_to(staging_dir / "applied.json")

    def _unfinished(self) -> list[Location]:
        pending_dir = self.location / "_pending"
        return [
            pending_dir / name
            for name in pending_dir.names()
            if (pending_dir / name / _PLAN_FILE).exists()
        ]

    def _within(self, df: DataFrame, labels: Collection[str]) -> DataFrame:
        return df.filter(self.partitioning.label().isin(list(labels)))

    def _folders(self, labels: Collection[str] | None = None) -> dict[str, Location]:
        prefix = f"{self.partitioning.name}="
        names = (name for name in self.location.names() if name.startswith(prefix))
        folders = {
            unquote(name.removeprefix(prefix)): self.location / name for name in names
        }
        return (
            folders
            if labels is None
            else {label: folders[label] for label in sorted(labels) if label in folders}
        )

    def _overwrite(self, writer: DataFrameWriter, overwrite_mode: str) -> None:
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.location.path, mode="overwrite"
        )

    def _writer(self, df: DataFrame, arranged: bool = False) -> DataFrameWriter:
        partition_col = self.partitioning.name
        labelled_df = df.withColumn(partition_col, self.partitioning.label())
        output_df = (
            labelled_df
            if arranged or self.arranged
            else self.partitioning.arrange(labelled_df)
        )
        writer = output_df.write.options(
            compression=self.compression, maxRecordsPerFile=0
        )
        return writer.partitionBy(partition_col)


def _list_data_files(folder: Location) -> list[str]:
    return [name for name in folder.names() if name.endswith(".parquet")]


def _find_smallest_file(folder: Location) -> str:
    return min(_list_data_files(folder), key=lambda name: (folder / name).size())
