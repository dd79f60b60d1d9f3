"""Tables maintained from a stream of raw rows: bronze, totals per store and day, and stock alerts.

Corrections can arrive arbitrarily late, so no watermark could ever evict a position from Spark's
state store. State is kept in a partitioned table instead, and a micro-batch updates only the
partitions that it has rows for. Stored rows retain the precedence columns used for deduplication,
so the result is independent of batch order and replaying a batch is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, max_by
from pyspark.sql.streaming import DataStreamWriter

from shelfcover.concurrency import run_concurrently
from shelfcover.functions.numbers import rounded_sum
from shelfcover.functions.stock import CRITICAL, is_stockout, replenishment_columns
from shelfcover.models.bronze import (
    BRONZE_COLUMNS,
    COMPLETENESS_MARKER_COLUMN,
    PRECEDENCE_COLUMNS,
    deduplicate_positions,
    deduplicate_positions_clustered,
    filter_complete_keys,
    parse_keys,
    parse_measures,
)
from shelfcover.models.masters import Masters
from shelfcover.models.silver import ADC_SPANS
from shelfcover.operators.merge import (
    differing_rows,
    null_safe_join,
    split_by_bloom_filter,
    union_all,
)
from shelfcover.operators.ranking import top_per_key
from shelfcover.plans.bronze import Listener
from shelfcover.policy import DEFAULT_POLICY, Policy
from shelfcover.schema import POSITION_KEY, STORE_SKU, typed_schema
from shelfcover.session import small_tasks
from shelfcover.sources.builds import BlueGreenTable
from shelfcover.sources.storage import Location, ScratchSpace
from shelfcover.sources.tables import MONTHLY, PartitionedTable, Partitioning, by_bucket

_STORE_DAY = ("business_date", "store_name")
_COSTS = ("sales_cost", "shrinkage_cost", "closing_cost")
_TOTALS_SCHEMA = (
    f"{typed_schema(*_STORE_DAY)}, position_count bigint, stockout_count bigint, "
    f"{typed_schema(*_COSTS)}"
)
_ALERT_COLUMNS = (*STORE_SKU, "store_region", "business_date", "closing_balance")
_ALERTS_SCHEMA = (
    f"{typed_schema(*_ALERT_COLUMNS)}, adc_7_days double, cover_days double"
)

# The alert state table is appended to, and compacted once per this many micro-batches.
_COMPACTION_INTERVAL = 16


class LiveTable(ABC):
    """Base class for tables derived from stored positions and updated with each micro-batch."""

    def __init__(self, *columns: str) -> None:
        self._columns = list(
            dict.fromkeys([*columns, *POSITION_KEY, *PRECEDENCE_COLUMNS])
        )
        self._schema = typed_schema(*self._columns)

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates this table from a stream of raw rows."""
        # Select columns up front, because Spark can't prune them through foreachBatch.
        return self.relevant(raw_df).writeStream.foreachBatch(self.absorb)

    def relevant(self, raw_df: DataFrame) -> DataFrame:
        """Select only the raw columns that this table depends on."""
        return raw_df.select(
            [
                c
                for c in raw_df.columns
                if c in (*self._columns, COMPLETENESS_MARKER_COLUMN)
            ]
        )

    @abstractmethod
    def absorb(self, raw_df: DataFrame, batch_no: int = 0) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the latest micro-batch."""

    def _typed(self, copies: DataFrame) -> DataFrame:
        return parse_measures(copies).select(self._columns)


class LiveBronze(LiveTable):
    """Bronze with no lookback window: an incoming row replaces a stored row of lower precedence.

    The target can be a warehouse's bronze table, so that the models are built on it. If it isn't
    built yet, the first batch builds it. `listener` is notified before each subsequent change.
    """

    def __init__(
        self, bronze: BlueGreenTable, listener: Listener | None = None
    ) -> None:
        super().__init__(*BRONZE_COLUMNS)
        self._bronze, self._ranked = bronze, replace(bronze, schema=self._schema)
        self._listener = listener

    def absorb(self, raw_df: DataFrame, batch_no: int = 0) -> None:
        """Upsert the batch. Stored positions ruled out by a Bloom filter skip the shuffle."""
        incoming_df = self._typed(parse_keys(raw_df))
        label = self._bronze.partitioning.label()
        if not self._bronze.is_built():
            self._bronze.overwrite(
                deduplicate_positions_clustered(incoming_df, label=label), arranged=True
            )
            return
        self._bronze.recover()
        spark = self._bronze.location.spark
        with small_tasks(spark), ScratchSpace(spark) as scratch:
            incoming_df = scratch.store(incoming_df)
            affected_partitions = self._bronze.labels_of(incoming_df)
            candidates_df, unmatched_df = split_by_bloom_filter(
                self._ranked.read(affected_partitions), incoming_df, POSITION_KEY
            )
            deduplicated_df = deduplicate_positions_clustered(
                candidates_df.unionByName(incoming_df), label=label
            )
            if self._listener:
                self._listener(candidates_df, deduplicated_df)
            merged_df = unmatched_df.unionByName(deduplicated_df)
            listener_notified = bool(self._listener)
            self._bronze.replace(
                merged_df,
                affected_partitions,
                listener_notified,
                arranged=True,
                move_files=True,
            )

    def read(self) -> DataFrame:
        """Return one typed row per date, store name and SKU."""
        return self._ranked.read().select(*BRONZE_COLUMNS)


class LiveStoreTotals(LiveTable):
    """Totals per store and day, in which a restated position replaces its earlier values."""

    def __init__(
        self, location: Location, partitioning: Partitioning = MONTHLY
    ) -> None:
        super().__init__("closing_balance", *_COSTS)
        self._positions = PartitionedTable(
            location / "positions", partitioning, self._schema
        )
        self._totals = PartitionedTable(
            location / "totals", partitioning, _TOTALS_SCHEMA
        )

    def absorb(self, raw_df: DataFrame, batch_no: int = 0) -> None:
        """Upsert the batch and recompute the totals of the affected partitions."""
        incoming_df = self._typed(parse_keys(raw_df).dropna(subset=_STORE_DAY))
        table = self._positions
        table.recover()
        affected_partitions = table.labels_of(incoming_df)
        table.replace(
            deduplicate_positions(
                incoming_df.unionByName(table.read(affected_partitions))
            ),
            affected_partitions,
        )
        totals_df = (
            self._positions.read(affected_partitions)
            .groupBy(*_STORE_DAY)
            .agg(
                count("*").alias("position_count"),
                count_if(is_stockout()).alias("stockout_count"),
                *[rounded_sum(name).alias(name) for name in _COSTS],
            )
        )
        self._totals.overwrite_partitions(totals_df, affected_partitions)

    def read(self) -> DataFrame:
        """Return position counts, stockout counts and costs per date and store."""
        return self._totals.read()


class LiveAlerts(LiveTable):
    """Alerts for the store-SKU pairs whose latest position is Critical.

    Positions are never retracted, so only the latest seven per store and SKU are needed. A batch
    ranks only the pairs that it contains, appends its rows that rank among those seven to the
    state table, and rewrites only the alert partitions that changed. Obsolete state rows don't
    affect the result and are removed by periodic compaction.

    Args:
        regions: the store region lookup, deduplicated to one row per store.
        buckets: the number of hash partitions by store and SKU, fixed for the life of the table.
            More buckets let a small batch read less; a large batch uses many tasks regardless.
    """

    def __init__(
        self,
        location: Location,
        regions: Masters,
        policy: Policy = DEFAULT_POLICY,
        buckets: int = 8,
    ) -> None:
        super().__init__("closing_balance", "sales_qty")
        partitioning = by_bucket(STORE_SKU, buckets)
        self._positions = PartitionedTable(
            location / "positions", partitioning, self._schema
        )
        self._alerts = PartitionedTable(
            location / "alerts", partitioning, _ALERTS_SCHEMA
        )
        self._regions, self._policy = regions, policy

    def absorb(self, raw_df: DataFrame, batch_no: int = 0) -> None:
        """Merge the batch into the state, and raise or clear alerts for its store-SKU pairs."""
        state_table = self._positions
        spark = self._positions.location.spark
        state_table.recover()
        self._alerts.recover()
        with ScratchSpace(spark) as scratch:
            incoming_df = scratch.store(
                self._typed(filter_complete_keys(parse_keys(raw_df)))
            )
            affected_partitions = state_table.labels_of(incoming_df)
            existing_df = null_safe_join(
                state_table.read(affected_partitions),
                incoming_df,
                STORE_SKU,
                "left_semi",
            )
            combined_df = union_all(
                [incoming_df.withColumn("is_new", lit(True)), existing_df]
            )
            recent_df = scratch.store(_averaged_copies(combined_df))
            run_concurrently(
                spark,
                lambda: state_table.append(recent_df.filter("is_new").drop("is_new")),
                lambda: self._update_alerts(recent_df, affected_partitions),
            )
        if (batch_no + 1) % _COMPACTION_INTERVAL == 0:
            state_table.replace(
                _averaged_copies(state_table.read()), state_table.labels()
            )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.read()

    def _update_alerts(
        self, recent_df: DataFrame, affected_partitions: list[str]
    ) -> None:
        latest_df = recent_df.groupBy(*STORE_SKU).agg(
            F.max("business_date").alias("business_date"),
            max_by("closing_balance", "business_date").alias("closing_balance"),
            avg("sales_qty").alias("adc_7_days"),
        )
        enriched_df = self._regions.attach(latest_df).withColumns(
            replenishment_columns(self._policy)
        )
        critical_df = enriched_df.filter(col("stock_health") == CRITICAL)
        new_alerts_df = critical_df.select(*_ALERT_COLUMNS, "adc_7_days", "cover_days")

        active_alerts_df = self._alerts.read(affected_partitions)
        changes_df = differing_rows(
            null_safe_join(active_alerts_df, recent_df, STORE_SKU, "left_semi"),
            new_alerts_df,
        )
        unaffected_df = null_safe_join(
            active_alerts_df, recent_df, STORE_SKU, "left_anti"
        )
        self._alerts.replace(
            unaffected_df.unionByName(new_alerts_df), self._alerts.labels_of(changes_df)
        )


def _averaged_copies(copies: DataFrame) -> DataFrame:
    window_size = ADC_SPANS["adc_7_days"]
    order_by = [desc("business_date")]
    return top_per_key(
        deduplicate_positions(copies), STORE_SKU, order_by, window_size, "age"
    ).drop("age")
