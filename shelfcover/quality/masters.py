"""Master data audits: missing or duplicate names, and fuzzy match suggestions for missing ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from shelfcover.functions.text import match_name
from shelfcover.models.masters import SHEETS, Masters
from shelfcover.models.silver import drop_null_stores
from shelfcover.operators.merge import null_safe_join, union_all
from shelfcover.operators.similarity import edit_distance_join
from shelfcover.sources.storage import materialize

# Sheets that intentionally cover only a subset of names.
PARTIAL_SHEETS = ("item_freezer_volume",)

_SHEET_KEY = ("master_name", "match_key")


def find_master_match_issues(bronze_df: DataFrame, masters: Masters) -> DataFrame:
    """Return the names missing or duplicated in each sheet, with the affected position counts."""
    match_count = coalesce("match_count", lit(0))
    is_missing = (match_count == 0) & ~col("master_name").isin(list(PARTIAL_SHEETS))
    lookup_names_df = _count_lookup_names(
        drop_null_stores(bronze_df), list(masters.sheets)
    )
    return (
        null_safe_join(
            lookup_names_df, _count_master_names(masters), _SHEET_KEY, "left"
        )
        .filter(is_missing | (match_count > 1))
        .select(
            "master_name",
            "lookup_name",
            when(is_missing, "missing").otherwise("repeated").alias("problem"),
            match_count.alias("match_count"),
            "position_rows",
        )
    )


def suggest_names(bronze_df: DataFrame, masters: Masters) -> DataFrame:
    """Suggest the closest master sheet entry within two edits of each unmatched name.

    Matching ignores case and leading or trailing spaces. The suggestion is null if nothing matches.
    """
    master_names_df = _count_master_names(masters)
    lookup_names_df = _count_lookup_names(bronze_df, list(masters.sheets)).filter(
        col("lookup_name") != ""
    )
    unmatched_df = null_safe_join(
        lookup_names_df, master_names_df, _SHEET_KEY, "left_anti"
    )
    probes_df = materialize(unmatched_df.withColumn("probe", match_name("lookup_name")))
    targets_df = master_names_df.groupBy(
        "master_name", match_name("match_key").alias("target")
    ).agg(F.min("match_key").alias("spelling"), count("*").alias("spellings"))

    pairs_df = edit_distance_join(probes_df, targets_df, "master_name")
    best_matches_df = (
        null_safe_join(pairs_df, targets_df, ["master_name", "target"])
        .groupBy("master_name", "probe")
        .agg(
            F.min(struct("distance", "spelling")).alias("best"),
            F.sum("spellings").alias("all"),
        )
    )
    return null_safe_join(
        probes_df, best_matches_df, ["master_name", "probe"], "left"
    ).select(
        "master_name",
        "lookup_name",
        col("best.spelling").alias("suggested_name"),
        col("best.distance").alias("edit_distance"),
        coalesce("all", lit(0)).alias("candidate_count"),
    )


def _count_lookup_names(positions_df: DataFrame, sheets: Sequence[str]) -> DataFrame:
    """Count the positions for each sheet and lookup name as `position_rows`."""
    columns = list(dict.fromkeys(SHEETS[sheet].match.column for sheet in sheets))
    name_counts_df = (
        positions_df.unpivot([], columns, "found_in", "lookup_name")
        .filter(col("lookup_name").isNotNull())
        .groupBy("found_in", "lookup_name")
        .agg(count("*").alias("position_rows"))
    )
    lookup_structs = [
        struct(
            lit(sheet).alias("master_name"),
            lit(SHEETS[sheet].match.column).alias("matched_on"),
            SHEETS[sheet].match.key("lookup_name").alias("match_key"),
        )
        for sheet in sheets
    ]
    return (
        name_counts_df.select("*", inline(array(*lookup_structs)))
        .filter(col("matched_on") == col("found_in"))
        .select(*_SHEET_KEY, "lookup_name", "position_rows")
    )


def _count_master_names(masters: Masters) -> DataFrame:
    """Count the master rows for each sheet and join key as `match_count`."""
    keys_df = union_all(
        lookup_df.select(lit(sheet).alias("master_name"), "match_key")
        for sheet, lookup_df in masters.lookups.items()
    )
    return keys_df.groupBy(*_SHEET_KEY).agg(count("*").alias("match_count"))
