"""Blue-green tables that stay readable during rebuilds and can be registered in the catalog."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcover.session import small_tasks
from shelfcover.sources.storage import Journal, Location
from shelfcover.sources.tables import PartitionedTable, Partitioning

# Table comment that identifies catalog entries created by this module.
_COMMENT = "Published by shelfcover"


class LayoutMismatch(ValueError):
    """Raised when a table's stored partitioning differs from the requested partitioning."""


@dataclass(frozen=True)
class BlueGreenTable:
    """A partitioned table whose rebuilds alternate between two directories, `even` and `odd`.

    A build writes to the inactive directory, then activates it with a journal commit. Readers see
    the previous build until that commit, and a failed build has no effect.

    Attributes:
        schema: the read schema; defaults to the schema written by the last build.
        name: optional name under which the table is registered in the session catalog.
        tracked: a date column whose maximum is stored in the metadata to avoid a scan.
    """

    location: Location
    partitioning: Partitioning
    schema: str | None = None
    name: str | None = None
    tracked: str | None = None

    def notes(self) -> dict[str, Any]:
        """Return the table metadata: `builds` count, `layout` and any other journal values."""
        return {"builds": 0, "unannounced": 0, "greatest": {}, **self._journal.read()}

    def is_built(self) -> bool:
        """Return whether at least one build has completed."""
        return self.notes()["builds"] > 0

    def labels(self) -> list[str]:
        """List the labels of the stored partitions."""
        return self._current().labels()

    def labels_of(self, df: DataFrame) -> list[str]:
        """Return the partition labels for the rows in `df`."""
        return self._current().labels_of(df)

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._current().read(labels)

    def greatest(self) -> date | None:
        """Return the maximum of `tracked`, scanning only partitions that have no statistics."""
        stats = self.notes()["greatest"]
        all_stats = stats | self._measure(
            self._current(), set(self.labels()) - set(stats)
        )
        return max(
            (date.fromisoformat(day) for day in all_stats.values() if day), default=None
        )

    def overwrite(self, df: DataFrame, arranged: bool = False, **metadata: Any) -> None:
        """Fully rebuild the table with the configured partitioning.

        `df` may read from the table itself. `metadata` is committed atomically with the build.
        """
        # A crash right after the last commit leaves the catalog pointing at the inactive directory.
        self.publish()
        build_number = self.notes()["builds"] + 1
        inactive = PartitionedTable(
            self._folder(build_number), self.partitioning, df.schema
        )
        with small_tasks(df.sparkSession):
            self._fill(inactive, df, arranged)
        self._journal.add(
            builds=build_number,
            layout=self.partitioning.name,
            columns=self.schema or df.schema.toNullable().toDDL(),
            greatest=self._measure(inactive, inactive.labels()),
            **metadata,
        )
        self.publish()

    def append(self, df: DataFrame) -> None:
        """Append rows to the current build."""
        self._forget(self.labels())
        self._current().append(df)
        self.publish()

    def replace(
        self,
        df: DataFrame,
        labels: Collection[str],
        consumers_notified: bool = False,
        arranged: bool = False,
        on_saved: Callable[[], None] | None = None,
        move_files: bool = False,
    ) -> None:
        """Overwrite exactly these partitions of the current build with their rows from `df`.

        Unless `consumers_notified` is set, the `unannounced` counter is incremented so that
        downstream consumers can detect the change.
        """
        current = self._current()
        if labels and not consumers_notified:
            self._journal.add(unannounced=self.notes()["unannounced"] + 1)
        retained_stats = self._forget(labels)
        with small_tasks(self.location.spark):
            current.replace(df, labels, arranged, on_saved, move_files)
        if new_stats := self._measure(current, labels):
            self._journal.add(greatest=retained_stats | new_stats)
        self.publish()

    def recover(self) -> None:
        """Complete a partition overwrite that was interrupted in an earlier run."""
        self._current().recover()

    def resume(self) -> None:
        """Run `recover`, then compute missing partition statistics and republish the table."""
        self.recover()
        stats = self.notes()["greatest"]
        if new_stats := self._measure(self._current(), set(self.labels()) - set(stats)):
            self._journal.add(greatest=stats | new_stats)
        self.publish()

    def publish(self) -> None:
        """Point `name` at the current build. The table is external: dropping it deletes no files.

        A schema change drops and recreates the catalog entry, so the name is briefly unavailable.
        If an entry with a different schema was not created by this module, it is left untouched
        and publishing fails.
        """
        if self.name is None or not self.is_built():
            return
        spark = self.location.spark
        metadata = self.notes()
        path = self._folder(metadata["builds"]).path
        schema = StructType.fromDDL(metadata["columns"])
        entry = (
            spark.catalog.getTable(self.name)
            if spark.catalog.tableExists(self.name)
            else None
        )
        if entry and spark.table(self.name).schema == schema:
            spark.sql(f"ALTER TABLE {self.name} SET LOCATION {{path}}", path=path)
        else:
            if entry and (entry.tableType, entry.description) == ("EXTERNAL", _COMMENT):
                spark.sql(f"DROP TABLE {self.name}")
            spark.sql(
                f"CREATE TABLE {self.name} ({metadata['columns']}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) COMMENT '{_COMMENT}' LOCATION {{path}}",
                path=path,
            )
        spark.catalog.refreshTable(self.name)

    @property
    def _journal(self) -> Journal:
        return Journal(self.location / "_journal")

    def _folder(self, build_number: int) -> Location:
        return self.location / ("even", "odd")[build_number % 2]

    def _current(self) -> PartitionedTable:
        metadata = self.notes()
        if metadata.get("layout", self.partitioning.name) != self.partitioning.name:
            raise LayoutMismatch(
                f"{self.location.path} is stored by {metadata['layout']}, not by "
                f"{self.partitioning.name}; only a full build can change that"
            )
        schema = self.schema or metadata.get("columns")
        return PartitionedTable(
            self._folder(metadata["builds"]), self.partitioning, schema
        )

    def _fill(self, inactive: PartitionedTable, df: DataFrame, arranged: bool) -> None:
        inactive.overwrite(df, arranged)

    def _forget(self, labels: Collection[str]) -> dict[str, str | None]:
        """Invalidate partition statistics before a write, so a crash can't leave them stale."""
        stats = self.notes()["greatest"]
        retained_stats = {
            label: day for label, day in stats.items() if label not in labels
        }
        if retained_stats != stats:
            self._journal.add(greatest=retained_stats)
        return retained_stats

    def _measure(
        self, table: PartitionedTable, labels: Collection[str]
    ) -> dict[str, str | None]:
        if self.tracked is None or not labels:
            return {}
        max_date = F.max(self.tracked).cast("string")
        stats_df = table.read(labels).groupBy(self.partitioning.label()).agg(max_date)
        return dict.fromkeys(labels) | dict(stats_df.collect())
