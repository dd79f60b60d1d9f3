"""Load history audits: restatements, late-arriving loads and partial reloads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    lit,
    nullif,
    struct,
)

from shelfcover.models.bronze import (
    LOOKBACK_DAYS,
    deduplicate_positions,
    filter_complete_keys,
    parse_keys,
    parse_measures,
)
from shelfcover.operators.merge import null_safe_join
from shelfcover.operators.ordered import with_preceding_aggregates
from shelfcover.operators.sizing import estimate_max_group_rows
from shelfcover.schema import POSITION_KEY
from shelfcover.sources.storage import materialize

MONITORED_MEASURES = ("sales_qty", "closing_balance")

# A reload is partial if it is missing more than this percentage of the previous load's stores.
MAX_LOST_PERCENT = 10


def find_restatements(raw_df: DataFrame) -> DataFrame:
    """Return each ingested record that changed an existing position's sales or closing balance."""
    versions_df = parse_measures(
        deduplicate_positions(filter_complete_keys(parse_keys(raw_df)), "ingested_at")
    )
    # The latest file date takes precedence, then the latest ingestion. Undated files count as latest.
    file_date = coalesce("load_dt", date_add(lit(date.max), 1))
    version = struct(file_date.alias("file_date"), "ingested_at", *MONITORED_MEASURES)
    ingestion_count = raw_df.select("ingested_at").distinct().count()
    history_df = with_preceding_aggregates(
        versions_df.select(
            *POSITION_KEY, "load_dt", "ingested_at", *MONITORED_MEASURES
        ),
        POSITION_KEY,
        ["ingested_at"],
        {"known": (F.max, version)},
        group_bound=ingestion_count,
    )

    previous = col("known")
    old_values = struct(*[previous[name].alias(name) for name in MONITORED_MEASURES])
    is_change = (file_date >= previous["file_date"]) & (
        struct(*MONITORED_MEASURES) != old_values
    )
    return history_df.filter(is_change).select(
        *POSITION_KEY,
        "ingested_at",
        *[
            value.alias(f"{prefix}_{name}")
            for name in MONITORED_MEASURES
            for prefix, value in (("old", previous[name]), ("new", col(name)))
        ],
        datediff(col("ingested_at").cast("date"), "business_date").alias("days_late"),
    )


def find_missed_loads(
    raw_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the loads that an incremental merge never reads. Any result requires a full rebuild."""
    loads_df = materialize(
        raw_df.groupBy("source_file", "load_dt", "ingested_at").agg(
            count("*").alias("row_count")
        )
    )
    ingestions_df = loads_df.groupBy("ingested_at").agg(
        F.max("load_dt").alias("newest")
    )
    watermark_agg = {"high_water_mark": (F.max, col("newest"))}
    watermarks_df = with_preceding_aggregates(
        ingestions_df, [], ["ingested_at"], watermark_agg
    )
    return (
        null_safe_join(
            loads_df, watermarks_df.dropna(subset="high_water_mark"), ["ingested_at"]
        )
        .withColumn("days_behind", datediff("high_water_mark", "load_dt"))
        .filter(col("load_dt").isNull() | (col("days_behind") > lookback_days))
        .select(
            "source_file",
            "load_dt",
            "ingested_at",
            "high_water_mark",
            "days_behind",
            "row_count",
        )
    )


def compare_reload_coverage(
    raw_df: DataFrame, max_lost_percent: float = MAX_LOST_PERCENT
) -> DataFrame:
    """Count the stores lost and added in each reload of a file, compared with its previous load."""
    load_key = ["source_file", "ingested_at"]
    previous_key = ["source_file", "previous_ingested_at"]
    store_code = nullif(col("store_code"), lit("")).alias("store_code")
    load_stores_df = materialize(raw_df.select(*load_key, store_code).distinct())
    loads_df = materialize(
        load_stores_df.groupBy(load_key).agg(count("store_code").alias("stores"))
    )
    reloads_df = with_preceding_aggregates(
        loads_df.withColumnRenamed("stores", "stores_after"),
        ["source_file"],
        ["ingested_at"],
        {"previous_ingested_at": (F.max, col("ingested_at"))},
        group_bound=estimate_max_group_rows(loads_df, ["source_file"]),
    ).dropna()

    stores_df = load_stores_df.dropna()
    previous_stores_df = stores_df.toDF(*previous_key, "store_code")
    current_stores_df = null_safe_join(stores_df, reloads_df, load_key)
    retained_df = null_safe_join(
        current_stores_df, previous_stores_df, previous_stores_df.columns, "left_semi"
    )
    comparison_df = null_safe_join(
        reloads_df, loads_df.toDF(*previous_key, "stores_before"), previous_key
    )
    comparison_df = null_safe_join(
        comparison_df, retained_df.groupBy(load_key).count(), load_key, "left"
    )

    retained_count = coalesce("count", lit(0))
    lost_count = col("stores_before") - retained_count
    return comparison_df.select(
        *load_key,
        "previous_ingested_at",
        "stores_before",
        "stores_after",
        lost_count.alias("stores_lost"),
        (col("stores_after") - retained_count).alias("stores_added"),
        (lost_count * 100 > col("stores_before") * max_lost_percent).alias(
            "is_partial"
        ),
    )
