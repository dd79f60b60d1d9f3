"""Key audits: duplicate and colliding keys, and the join fan-out or data loss they cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    isnull,
    struct,
    when,
    xxhash64,
)

from shelfcover.functions.text import clean_item_name, match_name
from shelfcover.models.bronze import (
    PRECEDENCE_COLUMNS,
    deduplicate_positions,
    parse_keys,
)
from shelfcover.models.silver import deduplicate_resolved, filter_valid_stores
from shelfcover.models.star import STORE_ATTRIBUTES
from shelfcover.operators.merge import null_safe_join
from shelfcover.quality.checks import GRAIN, repeated_keys
from shelfcover.schema import POSITION_KEY
from shelfcover.sources.storage import materialize


def find_grain_violations(main_df: DataFrame) -> DataFrame:
    """Return the key combinations that fail the grain uniqueness check.

    If `store_spellings` is 1, the cause is a duplicate master row; otherwise it is spelling variants.
    """
    # Duplicates are rare, so filter to them before running the costlier name aggregations.
    rows_per_key = count("*").over(Window.partitionBy(xxhash64(*GRAIN)))
    duplicates_df = repeated_keys(
        main_df.withColumn("_sharing", rows_per_key).filter(col("_sharing") > 1),
        GRAIN,
        F.min("store_name").alias("store_name"),
        F.min("item_name").alias("item_name"),
        count_distinct("store_name").alias("store_spellings"),
    )
    return duplicates_df.select(
        *GRAIN, "store_name", "item_name", "copies", "store_spellings"
    )


def find_duplicate_dimension_keys(resolved_df: DataFrame) -> DataFrame:
    """Return the store and product keys with multiple dimension rows, and their fact row counts.

    This reads resolved rows because cleaning discards the name that a product key is derived from.
    """
    facts_df = deduplicate_resolved(filter_valid_stores(resolved_df))
    is_store = col("is_store")
    variants_df = facts_df.groupingSets(
        [list(STORE_ATTRIBUTES), ["item_name"]], *STORE_ATTRIBUTES, "item_name"
    ).agg((grouping("item_name") == 1).alias("is_store"), count("*").alias("fact_rows"))

    display_name = when(is_store, col("store_name")).otherwise(
        clean_item_name("item_name")
    )
    return (
        variants_df.groupBy(
            when(is_store, "dim_store").otherwise("dim_product").alias("table_name"),
            match_name(coalesce("store_name", "item_name")).alias("match_name"),
        )
        .agg(
            count_distinct(struct(display_name, *STORE_ATTRIBUTES)).alias("row_count"),
            count_distinct(display_name).alias("name_count"),
            F.sum("fact_rows").alias("fact_rows"),
        )
        .filter(col("row_count") > 1)
    )


def find_key_collisions(raw_df: DataFrame) -> DataFrame:
    """Return parsed keys whose highest-precedence load has multiple store codes or raw SKU strings.

    Bronze deduplication keeps only one of them, so the others are valid positions that are dropped.
    """
    parsed_df = parse_keys(raw_df.withColumn("sku_text", col("sku")))
    source_key = struct("store_code", "sku_text")

    # Nearly all keys map to a single source key. Two hashes per row are enough to filter those out.
    source_hash = xxhash64(source_key, isnull("store_code"))
    hashed_df = parsed_df.withColumn("key_hash", xxhash64(*POSITION_KEY))
    key_flags_df = hashed_df.groupBy("key_hash").agg(
        (F.min(source_hash) != F.max(source_hash)).alias("varies")
    )
    candidates_df = null_safe_join(
        hashed_df, materialize(key_flags_df.filter("varies")), ["key_hash"], "left_semi"
    )
    versions_df = materialize(
        candidates_df.select(
            *POSITION_KEY, "source_file", "sku_text", *PRECEDENCE_COLUMNS
        )
    )

    load_key = [*POSITION_KEY, "source_file", "ingested_at"]
    rename_map = {"store_code": "kept_store_code", "sku_text": "kept_sku_text"}
    deduplicated_df = (
        deduplicate_positions(versions_df)
        .select(*load_key, *rename_map)
        .withColumnsRenamed(rename_map)
    )
    # Wrap columns in a struct so that count_distinct includes nulls.
    counts_df = versions_df.groupBy(load_key).agg(
        count_distinct(source_key).alias("identity_count"),
        count_distinct(struct("store_code")).alias("store_code_count"),
        count_distinct(struct("sku_text")).alias("sku_text_count"),
    )
    collisions_df = null_safe_join(
        counts_df.filter(col("identity_count") > 1), deduplicated_df, load_key
    )
    return collisions_df.drop("source_file", "ingested_at")
