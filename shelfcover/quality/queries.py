"""Entry points that run data quality checks and audits on a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcover.models.masters import Masters
from shelfcover.models.views import Views
from shelfcover.models.warehouse import Warehouse
from shelfcover.policy import DEFAULT_POLICY, Policy
from shelfcover.quality.completeness import reconcile_row_counts, find_reporting_gaps
from shelfcover.quality.keys import (
    find_duplicate_dimension_keys,
    find_grain_violations,
    find_key_collisions,
)
from shelfcover.quality.loads import (
    find_missed_loads,
    compare_reload_coverage,
    find_restatements,
)
from shelfcover.quality.masters import find_master_match_issues, suggest_names
from shelfcover.quality.payloads import count_cast_failures, profile_field_presence
from shelfcover.session import small_tasks
from shelfcover.snapshot import FRESHNESS_CHECK_TIMES, RUN_TIME
from shelfcover.sources.storage import materialize


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key combinations that fail the grain uniqueness check."""
    views = Views(spark, data_dir)
    with small_tasks(spark, views.raw.count()):
        return materialize(find_grain_violations(views.main))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate dimension keys and the number of fact rows that would fan out in a join."""
    return find_duplicate_dimension_keys(Views(spark, data_dir).resolved_stores)


def bronze_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed keys shared by different stores or SKUs, of which bronze keeps only one."""
    return find_key_collisions(Views(spark, data_dir).raw)


def master_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores and items that are missing or duplicated in each master sheet."""
    views = Views(spark, data_dir)
    return find_master_match_issues(views.bronze, views.masters)


def master_name_suggestions(
    spark: SparkSession,
    data_dir: str,
    sheets: Sequence[str] = ("outlet_category", "item_category"),
) -> DataFrame:
    """Suggest the closest master entry for each unmatched name."""
    views = Views(spark, data_dir)
    return suggest_names(views.bronze, Masters(views.sources.masters(*sheets)))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that permissive casting converts to null, per file and column."""
    return count_cast_failures(Views(spark, data_dir).raw)


def payload_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw payload fields and when they appeared, including those that bronze ignores."""
    return profile_field_presence(Views(spark, data_dir).raw)


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of late corrections to sales and closing stock."""
    return find_restatements(Views(spark, data_dir).raw)


def lookback_missed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving or undated loads that the incremental merge skips."""
    return find_missed_loads(Views(spark, data_dir).raw)


def partial_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reload of a file with its previous load, flagging those missing too many stores."""
    return compare_reload_coverage(Views(spark, data_dir).raw)


def store_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading days missing from each store's history, as date ranges to backfill."""
    return find_reporting_gaps(Views(spark, data_dir).raw)
