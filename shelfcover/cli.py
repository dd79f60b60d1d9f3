"""Run the daily job or one of its stages, or a ready-made query.

A command exits with 1 if the gate refuses the fetch or a check fails, so a scheduler can alert.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfcover.extract.fetch import Extract
from shelfcover.extract.gate import (
    MAX_FAILURE_PERCENT,
    FetchRefused,
    Gate,
    require_passed,
)
from shelfcover.extract.stores import NoUsableStores, store_entries
from shelfcover.extract.windows import RunSettings
from shelfcover.models.bronze import LOOKBACK_DAYS
from shelfcover.models.masters import Masters
from shelfcover.models.warehouse import PERIODS, Warehouse
from shelfcover.plans.bronze import (
    merge_bronze,
    rebuild_bronze,
    repair_bronze,
    sync_deletes,
)
from shelfcover.plans.build import build_gold, build_silver
from shelfcover.plans.daily import Workspace, run_day
from shelfcover.plans.land import (
    land_fetch,
    load_raw,
    preview_fetch,
    report_unkeyed_files,
)
from shelfcover.plans.refresh import IncrementalWarehouse, warehouse_listener
from shelfcover.policy import DEFAULT_POLICY, Policy
from shelfcover.quality.checks import CheckReport, check_freshness, check_warehouse
from shelfcover.session import build_session
from shelfcover.sources.builds import LayoutMismatch
from shelfcover.sources.catalog import Sources
from shelfcover.sources.raw import read_field_names
from shelfcover.sources.service import LivePages, RecordedPages
from shelfcover.sources.storage import Location, create_literal_df
from shelfcover.sources.tables import UnfinishedWrite
from shelfcover.streaming.positions import LiveBronze
from shelfcover.streaming.raw import ingest

log = logging.getLogger(__name__)

_QUERY_PACKAGES = ("extract", "models", "plans", "quality", "reports", "learning")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the `queries` modules that give a table, by name."""
    modules = [
        import_module(f"shelfcover.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] == "DataFrame"
    }


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and give its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcover").setLevel(logging.INFO)
    try:
        return 0 if options.command(build_session(), options) else 1
    except (FetchRefused, NoUsableStores) as refusal:
        log.error("nothing was landed: %s", refusal)
    except (AnalysisException, LayoutMismatch, UnfinishedWrite) as error:
        log.error("%s", error)
    return 1


def _daily(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run all stages. Give a retry the same --run-time, and it goes on where the run stopped."""
    outcome = run_day(
        _create_extract(spark, options),
        _load_masters(spark, options),
        _create_workspace(spark, options),
        options.run_time,
        options.policy,
        gate=_create_quality_gate(options),
        lookback_days=options.lookback_days,
        require_all_runs=True,
        incremental=options.incremental,
    )
    return _show_check_results(spark, outcome.checks)


def _extract(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Fetch a window of dates and replace them in the landing folder."""
    fetched = _create_extract(spark, options, options.dry_run).fetch()
    if options.dry_run:
        preview_fetch(fetched, _create_quality_gate(options)).orderBy(
            "business_date"
        ).show(options.rows)
        verdicts = dict(
            _create_quality_gate(options)
            .verdicts(fetched)
            .select("run_id", "verdict")
            .collect()
        )
    else:
        verdicts = land_fetch(
            fetched,
            _create_workspace(spark, options).landing,
            _create_quality_gate(options),
        )
    require_passed(verdicts)
    return True


def _load(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Append the landing folder to raw."""
    workspace = _create_workspace(spark, options)
    landing = workspace.landing
    raw = workspace.raw
    bronze = workspace.warehouse.bronze
    report_unkeyed_files(landing, raw)
    if options.into_bronze and not bronze.is_built():
        rebuild_bronze(raw.positions(), bronze)
    if options.only_new or options.into_bronze:
        listener = (
            warehouse_listener(workspace.warehouse) if options.incremental else None
        )
        live = LiveBronze(bronze, listener) if options.into_bronze else None
        ingest(landing, raw, live, workspace.runs)
    else:
        load_raw(landing, raw, options.run_time)
    return True


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Merge raw into bronze, then rebuild or refresh silver and gold."""
    workspace = _create_workspace(spark, options)
    masters = _load_masters(spark, options)
    raw = workspace.raw.positions()
    warehouse = workspace.warehouse
    models = IncrementalWarehouse(warehouse, masters, options.policy)
    bronze = warehouse.bronze
    listener = models.note if options.incremental else None
    if options.full_refresh:
        rebuild_bronze(raw, bronze)
    else:
        merge_bronze(raw, bronze, options.lookback_days, listener)
    if options.repair:
        log.info(
            "%d dates were repaired", len(repair_bronze(raw, bronze, listener).dates)
        )
    if options.sync_deletes:
        log.info(
            "%d positions were withdrawn", sync_deletes(raw, bronze, listener).count()
        )
    if options.incremental:
        log.info(
            "%d partitions of the mart were written",
            len(models.refresh(options.run_time)),
        )
    else:
        build_silver(warehouse, masters)
        build_gold(warehouse, options.run_time, options.policy)
    return True


def _sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a statement on the stored tables, which it names like gold.inventory_summary."""
    Warehouse.open(
        spark, options.root, options.partition_by, options.publish_as or "{layer}"
    )
    spark.sql(options.statement).show(options.rows, truncate=False)
    return True


def _test(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run the data tests on the stored tables."""
    return _show_check_results(
        spark, check_warehouse(_create_workspace(spark, options).warehouse)
    )


def _freshness(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Grade the age of the newest raw load."""
    raw = _create_workspace(spark, options).raw.positions()
    graded = check_freshness(raw, [options.run_time]).first()
    print(f"{graded.status}; newest load: {graded.newest_ingested_at or 'none'}")
    return graded.status != "error"


def _query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show a ready-made query over a folder of source tables, or write it as Parquet."""
    result = discover_queries()[options.name](spark, options.sources)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.rows)
    return True


def _create_workspace(spark: SparkSession, options: argparse.Namespace) -> Workspace:
    history = (
        Sources(spark, options.history).read("raw_positions")
        if options.history
        else None
    )
    mapping = options.field_names and read_field_names(
        Location(spark, options.field_names)
    )
    root = Location(spark, options.root)
    return Workspace.at(
        root, history, options.partition_by, options.publish_as, mapping
    )


def _load_masters(spark: SparkSession, options: argparse.Namespace) -> Masters:
    return Masters(
        Sources(spark, options.sources).masters(), unique=options.unique_masters
    )


def _create_quality_gate(options: argparse.Namespace) -> Gate:
    return Gate(options.max_failure_percent, options.gate_each_date)


def _create_extract(
    spark: SparkSession, options: argparse.Namespace, dry_run: bool = False
) -> Extract:
    runs = RunSettings(
        started_at=options.run_time,
        start_date=options.start_date,
        end_date=options.end_date,
        days_back=options.days_back,
        exclude_today=not options.include_today,
        time_zone=options.time_zone,
        dry_run=dry_run,
        run_id=options.run_id,
    ).as_runs(spark)
    if options.service is None:
        read = Sources(spark, options.sources).read
        return Extract(runs, read("store_list"), RecordedPages(read("activity_pages")))
    answer = create_literal_df(
        spark, [(options.service.get_store_list(),)], "body string"
    )
    pages = LivePages(options.service.get_page, options.concurrency, options.retries)
    return Extract(runs, store_entries(answer), pages)


def _show_check_results(spark: SparkSession, checks: CheckReport) -> bool:
    checks.as_table(spark).show(truncate=False)
    return checks.passed


def _policy_file(path: str) -> Policy:
    try:
        return Policy.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"no usable policy in {path}: {error!r}"
        ) from error


def _service_module(name: str) -> ModuleType:
    try:
        return import_module(name)
    except ImportError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcover", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, *option_sets: Callable) -> Callable:
        own = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        own.set_defaults(command=run)
        for add_options in option_sets:
            add_options(own.add_argument)
        return own.add_argument

    command(_daily, _storage_options, _source_options, _fetch_options, _model_options)
    add = command(
        _extract, _storage_options, _source_options, _fetch_options, _show_options
    )
    add(
        "--dry-run",
        action="store_true",
        help="show what would be landed and land nothing",
    )
    add = command(_load, _storage_options)
    add(
        "--only-new",
        action="store_true",
        help="skip the files that were loaded this way before",
    )
    add(
        "--into-bronze",
        action="store_true",
        help="like --only-new, and stream raw into bronze",
    )
    add(
        "--incremental",
        action="store_true",
        help="note its changes for build --incremental",
    )
    add = command(_build, _storage_options, _source_options, _model_options)
    add("--full-refresh", action="store_true", help="rebuild bronze from all of raw")
    add(
        "--repair",
        action="store_true",
        help="bring in the loads that the lookback missed",
    )
    add(
        "--sync-deletes",
        action="store_true",
        help="drop positions that a reload no longer has",
    )
    add = command(_sql, _storage_options, _show_options)
    add("statement", help="a Spark SQL statement")
    command(_test, _storage_options)
    command(_freshness, _storage_options)
    add = command(_query, _source_options, _show_options)
    add(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    add("--out", help="a new folder for the whole result")
    return parser


def _storage_options(add: Callable) -> None:
    add("--root", required=True, help="folder of landing, raw and the warehouse")
    add(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    add("--history", help="folder with a table raw_positions of earlier loads")
    add("--partition-by", choices=PERIODS, help=f"default: as stored, or {PERIODS[0]}")
    add(
        "--publish-as",
        metavar="NAMESPACE",
        help="name the tables in the catalog, e.g. {layer}",
    )
    add(
        "--field-names",
        metavar="FILE",
        help="JSON file of other spellings of the columns",
    )


def _source_options(add: Callable) -> None:
    add(
        "--sources",
        required=True,
        help="folder of the master sheets and other source tables",
    )


def _show_options(add: Callable) -> None:
    add("--rows", type=int, default=40, help="how many rows to show")


def _fetch_options(add: Callable) -> None:
    add("--start-date", help="first date of an explicit window, YYYY-MM-DD")
    add("--end-date", help="last date of an explicit window, YYYY-MM-DD")
    add("--days-back", type=int, help="length of the rolling window")
    add("--include-today", action="store_true", help="let the rolling window end today")
    add("--time-zone", default="UTC", help="the zone that says which day is today")
    add(
        "--service",
        type=_service_module,
        help="module with get_store_list and get_page",
    )
    add(
        "--run-id",
        type=int,
        default=1,
        help="without a service: the recorded run to replay",
    )
    add("--concurrency", type=int, default=LivePages.concurrency, help="calls at once")
    add("--retries", type=int, default=LivePages.retries, help="further tries per call")
    add(
        "--max-failure-percent",
        type=float,
        default=MAX_FAILURE_PERCENT,
        help="the gate's limit",
    )
    add(
        "--gate-each-date",
        action="store_true",
        help="also hold back single dates over the limit",
    )


def _model_options(add: Callable) -> None:
    add(
        "--policy",
        type=_policy_file,
        default=DEFAULT_POLICY,
        help="JSON file of thresholds",
    )
    add(
        "--lookback-days",
        type=int,
        default=LOOKBACK_DAYS,
        help="how far back a merge reads",
    )
    add(
        "--unique-masters",
        action="store_true",
        help="keep one row per name of every sheet",
    )
    add("--incremental", action="store_true", help="rewrite only the dates that change")
