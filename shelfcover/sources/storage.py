"""Utilities for Hadoop-compatible file systems, and scratch space shared by all executors."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# By default a file stream skips files a week older than its newest, such as moved or restored ones.
_UNLIMITED_FILE_AGE = "100000d"


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths into one string in the JVM to avoid several Py4J calls per entry.
        joined = (
            self._java("scala.collection.mutable.ArraySeq").make(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def files(self, skip_prefix: str) -> dict[str, int]:
        """List files recursively, mapping relative paths to modification times in milliseconds.

        Skips entries that Spark treats as hidden and those whose name starts with `skip_prefix`.
        """
        mtimes = {}
        for name in (
            name
            for name in self.names()
            if not name.startswith(("_", ".", skip_prefix))
        ):
            status = self._file_system.getFileStatus((self / name)._hadoop_path)
            if status.isDirectory():
                mtimes |= {
                    f"{name}/{subpath}": mtime
                    for subpath, mtime in (self / name).files(skip_prefix).items()
                }
            else:
                mtimes[name] = status.getModificationTime()
        return mtimes

    def watch(self, schema: StructType | str, **options: bool | int) -> DataFrame:
        """Read the directory as a Parquet file stream, with no limit on file age."""
        reader = self.spark.readStream.schema(schema).options(
            maxFileAge=_UNLIMITED_FILE_AGE, **options
        )
        return reader.parquet(self.make_folder().path)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, for non-Spark readers."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._file_system.makeQualified(self._hadoop_path).depth()

    def make_folder(self) -> Location:
        """Create the directory and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file."""
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Write a small file in UTF-8."""
        self.write_bytes(text.encode())

    def publish_text(self, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        temp_file.write_text(text)
        temp_file.move_to(self)

    def read_text(self) -> str:
        """Read a small file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    @contextmanager
    def work_folder(self) -> Iterator[Location]:
        """Yield a new subdirectory that is deleted on success and kept for recovery on failure."""
        folder = (self / uuid4().hex).make_folder()
        yield folder
        self._file_system.delete(folder._hadoop_path, True)

    def session_folder(self) -> Location:
        """Create a subdirectory that is deleted when the Spark application exits."""
        folder = (self / f"shelfcover-{uuid4().hex}").make_folder()
        self._file_system.deleteOnExit(folder._hadoop_path)
        return folder

    def _java(self, name: str) -> JavaClass:
        return JavaClass(name, self.spark.sparkContext._gateway._gateway_client)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class Journal:
    """A small key-value store with atomic updates. Each version is a numbered JSON file."""

    folder: Location

    def read(self) -> dict[str, Any]:
        """Return the values of the latest version."""
        version = self._latest()
        return json.loads(self._state(version).read_text()) if version else {}

    def add(self, /, **updates: Any) -> None:
        """Commit a new version with `updates` merged into the current values."""
        self._state(self._latest() + 1).publish_text(json.dumps(self.read() | updates))

    def _latest(self) -> int:
        stems = (name.removesuffix(".json") for name in self.folder.names())
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def _state(self, version: int) -> Location:
        return self.folder / f"{version:08d}.json"


def create_scratch_folder(spark: SparkSession) -> Location:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return Location(spark, _get_scratch_root(spark)).session_folder()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, persists results that must
    not be recomputed, and gives the optimizer accurate size statistics.
    """
    return _write_and_read(df, create_scratch_folder(df.sparkSession) / "rows", {})


class ScratchSpace:
    """Context manager that stores a computation's intermediate tables and deletes them on exit.

    Use `materialize` for results that must outlive the context.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str] | None = None
    ) -> None:
        self._folder = create_scratch_folder(spark)
        self._options = options or {}
        self._places: dict[DataFrame, Location] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in this scratch space, using its Parquet options."""
        location = self._folder / uuid4().hex
        table = _write_and_read(df, location, self._options)
        self._places[table] = location
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`. They must not be read afterwards."""
        for table in tables:
            self._remove(self._places.pop(table))

    def advance(self, previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
        """Materialize the next iteration's state and release the previous one."""
        stored_df = self.store(next_df)
        self.release(previous_df)
        return stored_df

    @staticmethod
    def _remove(location: Location) -> None:
        location._file_system.delete(location._hadoop_path, True)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results, inlined in the plan so its size is known."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _write_and_read(
    df: DataFrame, location: Location, options: Mapping[str, str]
) -> DataFrame:
    df.write.options(**options).parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
