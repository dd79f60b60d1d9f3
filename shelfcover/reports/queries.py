"""Query entry points that build each report from a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcover.models.bronze import filter_complete_keys
from shelfcover.models.views import Views
from shelfcover.models.warehouse import STAR_TABLES, Warehouse
from shelfcover.policy import DEFAULT_POLICY, Policy
from shelfcover.reports import (
    consumption,
    estimates,
    health,
    hindsight,
    history,
    movements,
    products,
    replenishment,
    valuation,
)
from shelfcover.schema import POSITION_KEY, STORE_SKU
from shelfcover.snapshot import PROPOSED_POLICY, RUN_DATE, RUN_TIME

_ASSESSMENT_COLUMNS = (
    "item_name",
    "category",
    "store_region",
    "closing_balance",
    "adc_7_days",
    "cover_days",
    "suggested_indent",
    "stock_health",
)


def replenishment_metrics(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return signed days of cover, suggested order and health band per store, SKU and day."""
    views = Views(spark, data_dir)
    regions = views.unique_masters("outlet_category")
    assessed = replenishment.assess_positions(views.consumption, regions, policy)
    return assessed.select(*POSITION_KEY, *_ASSESSMENT_COLUMNS)


def advice_as_first_known(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each position's cover, suggested order and band at first load with the latest values."""
    views = Views(spark, data_dir)
    regions = views.unique_masters("outlet_category")
    return hindsight.compare_initial_and_latest_recommendations(
        views.raw, regions, policy
    )


def latest_stock_position(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the latest known stock, cover and health for each store and SKU."""
    latest = _latest(Views(spark, data_dir), run_date, policy)
    return latest.select(
        *STORE_SKU,
        "business_date",
        *_ASSESSMENT_COLUMNS,
        "days_since_seen",
        "is_current",
    )


def order_sheet(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each store's suggested orders for `run_date`, rounded to whole cases."""
    latest = _latest(Views(spark, data_dir), run_date, policy, "item_category")
    return replenishment.round_orders_to_cases(latest)


def freezer_limited_orders(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Cap frozen item orders for `run_date` to the free freezer space, most urgent first."""
    master_tables = ("item_category", "item_freezer_volume", "freezer_capacity")
    return replenishment.cap_orders_to_freezer_capacity(
        _latest(Views(spark, data_dir), run_date, policy, *master_tables)
    )


def reorder_points(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute safety stock and reorder point per store and SKU from its sales and order cycle."""
    views = Views(spark, data_dir)
    masters = views.unique_masters("item_category", "indent_cycles")
    return replenishment.compute_reorder_points(views.positions, masters, run_date)


def run_out_alerts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return items with a projected stockout before their store's next order date."""
    master_tables = ("item_category", "indent_cycles")
    latest = _latest(Views(spark, data_dir), run_date, DEFAULT_POLICY, *master_tables)
    return replenishment.find_projected_stockouts(latest, run_date)


def excess_rebalancing(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Propose stock transfers from Excess stores to Critical stores in the same region."""
    latest = _latest(Views(spark, data_dir), run_date, policy)
    return replenishment.propose_transfers(latest, policy)


def critical_episodes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each continuous Critical period per store and SKU, with its stockout days and end."""
    return health.find_critical_periods(replenishment_metrics(spark, data_dir, policy))


def policy_change_impact(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    proposed: Policy = PROPOSED_POLICY,
) -> DataFrame:
    """Summarize the changes in health bands and suggested orders under a proposed policy."""
    return health.compare_policies(
        replenishment_metrics(spark, data_dir, policy), proposed
    )


def store_freezer_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total freezer utilization per store and day."""
    views = Views(spark, data_dir)
    volumes = views.unique_masters("item_freezer_volume")
    return health.compute_freezer_utilization(
        views.bronze, volumes, views.unique_masters("freezer_capacity")
    )


def calendar_day_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average daily consumption over calendar days to avoid overstating intermittent demand."""
    return consumption.compute_calendar_consumption(Views(spark, data_dir).positions)


def consumption_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 7- and 28-observation moving averages against the next reported sales."""
    return consumption.backtest_averages(
        filter_complete_keys(Views(spark, data_dir).consumption)
    )


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales outliers, which distort an item's suggested order."""
    return consumption.find_sales_outliers(Views(spark, data_dir).positions)


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales lost to stockouts per month, store and SKU."""
    return consumption.estimate_lost_sales(Views(spark, data_dir).positions)


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cost of goods sold, wastage, purchases, stock value and turnover per store."""
    return valuation.compute_monthly_valuation(Views(spark, data_dir).positions)


def daily_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain-wide stock value per calendar day and category."""
    return valuation.compute_daily_stock_value(Views(spark, data_dir).positions)


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each store's items as A, B or C by their share of consumption value."""
    return valuation.classify_by_value(Views(spark, data_dir).positions)


def top_wastage_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by shrinkage cost per store and month."""
    return valuation.rank_skus_by_wastage_cost(Views(spark, data_dir).positions)


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value stock and goods sold at a running weighted-average purchase cost."""
    return valuation.compute_weighted_average_costs(Views(spark, data_dir).positions)


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions that don't reconcile with their movements or the previous closing balance."""
    return movements.find_balance_discrepancies(Views(spark, data_dir).positions)


def transfer_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity of stock lost or still in transit per SKU and day."""
    return movements.reconcile_transfers(Views(spark, data_dir).positions)


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down on-hand stock by receipt date, assuming FIFO."""
    return movements.compute_fifo_stock_aging(Views(spark, data_dir).positions)


def dead_stock(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return on-hand stock with no sales for at least four weeks."""
    return movements.find_idle_stock(Views(spark, data_dir).positions, run_date)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each SKU's name, category and unit."""
    return history.build_product_history(Views(spark, data_dir).bronze)


def store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 name history of each store code, with each name's region and coaches."""
    views = Views(spark, data_dir)
    masters = views.unique_masters("outlet_category", "store_master")
    return history.build_store_history(views.bronze, masters)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs that refer to the same product across name and code changes."""
    return products.build_identity_groups(Views(spark, data_dir).bronze)


def approx_cover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of days of cover per region and month, for tuning the thresholds."""
    return estimates.estimate_cover_quantiles(replenishment_metrics(spark, data_dir))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stores, SKUs and store-SKU pairs with sales in each day's trailing 28 days."""
    return estimates.estimate_trailing_active_counts(Views(spark, data_dir).positions)


def approx_frequent_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs that account for a large share of all stockout days."""
    return estimates.find_frequent_stockouts(Views(spark, data_dir).positions)


def _latest(
    views: Views, run_date: date, policy: Policy, *extra_master_tables: str
) -> DataFrame:
    """Assess the latest positions, filtering first to avoid joining and assessing older rows."""
    latest = replenishment.get_latest_positions(
        filter_complete_keys(views.consumption), run_date
    )
    masters = views.unique_masters("outlet_category", *extra_master_tables)
    return replenishment.assess_positions(latest, masters, policy)
