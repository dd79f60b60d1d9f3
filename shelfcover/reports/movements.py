"""Stock movement reports: reconciliation, transfers, aging and idle stock.

`positions` arguments must come from `filter_complete_keys`, so window partition sizes are bounded
by the number of calendar days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    stack,
    when,
)

from shelfcover.functions.numbers import (
    coalesce_zero,
    round_total,
    rounded_sum,
    remove_float_noise,
)
from shelfcover.models.bronze import series_window_by_date
from shelfcover.operators.merge import null_safe_join
from shelfcover.schema import POSITION_KEY, STORE_SKU

# Receipts (new goods) and corrections are added to the stock balance; issues are subtracted.
RECEIPTS = ("purchase", "transfer_in", "housemade")
CORRECTIONS = ("returns", "voided", "audit_variance", "adjustment")
ISSUES = ("sales", "shrinkage", "transfer_out", "house_consumed")

QUARTERLY_MEASURES = ("sales_qty", "sales_cost", "purchase_cost", "shrinkage_cost")


def find_balance_discrepancies(positions: DataFrame) -> DataFrame:
    """Return positions that don't reconcile with their movements or the previous closing balance."""
    opening = col("opening_balance")
    closing = col("closing_balance")
    additions = [coalesce_zero(f"{name}_qty") for name in (*RECEIPTS, *CORRECTIONS)]
    deductions = [-coalesce_zero(f"{name}_qty") for name in ISSUES]
    discrepancies = positions.select(
        *POSITION_KEY,
        round_total(closing - sum(additions + deductions, opening)).alias(
            "movement_gap"
        ),
        lag("business_date").over(series_window_by_date()).alias("previous_date"),
        round_total(opening - lag(closing).over(series_window_by_date())).alias(
            "carry_gap"
        ),
    )
    return discrepancies.filter((col("movement_gap") != 0) | (col("carry_gap") != 0))


def reconcile_transfers(positions: DataFrame) -> DataFrame:
    """Compare outbound and inbound transfers per SKU and day, with the cumulative imbalance."""
    sent = coalesce_zero("transfer_out_qty")
    received = coalesce_zero("transfer_in_qty")
    cumulative_window = Window.partitionBy("sku").orderBy("business_date")
    return (
        positions.filter((sent != 0) | (received != 0))
        .groupBy("sku", "business_date")
        .agg(
            F.sum(sent).alias("sent_qty"),
            F.sum(received).alias("received_qty"),
            count_if(sent != 0).alias("sending_stores"),
            count_if(received != 0).alias("receiving_stores"),
        )
        .withColumn("imbalance_qty", col("sent_qty") - col("received_qty"))
        .withColumn("open_qty", F.sum("imbalance_qty").over(cumulative_window))
    )


def compute_fifo_stock_aging(positions: DataFrame) -> DataFrame:
    """Break down the latest stock of each store and SKU by receipt date, assuming FIFO.

    Stock in excess of all recorded receipts gets one row with a null receipt date.
    """
    date_desc_window = Window.partitionBy(*STORE_SKU).orderBy(desc("business_date"))
    cumulative_window = date_desc_window.rowsBetween(Window.unboundedPreceding, 0)
    receipt = col("receipt")
    latest_balance = first("closing_balance").over(cumulative_window)
    received_qty = greatest(
        sum(coalesce_zero(f"{name}_qty") for name in RECEIPTS), lit(0.0)
    )
    daily_receipts = positions.withColumn("receipt", received_qty).withColumns(
        {
            "position_date": first("business_date").over(cumulative_window),
            "older_stock": latest_balance - F.sum(receipt).over(cumulative_window),
            "is_oldest": lead("business_date").over(date_desc_window).isNull(),
        }
    )

    older_stock = col("older_stock")
    dated_lot = (col("business_date"), receipt + least(older_stock, lit(0.0)))
    undated_lot = (lit(None).cast("date"), when(col("is_oldest"), older_stock))
    lots = stack(lit(2), *dated_lot, *undated_lot).alias("receipt_date", "on_hand_qty")
    return (
        daily_receipts.filter(older_stock + receipt > 0)
        .select(*STORE_SKU, "position_date", lots)
        .filter(remove_float_noise(col("on_hand_qty")) > 0)
        .select(*STORE_SKU, "receipt_date", "position_date", "on_hand_qty")
        .withColumn("age_days", datediff("position_date", "receipt_date"))
    )


def find_idle_stock(positions: DataFrame, run_date: date, days: int = 28) -> DataFrame:
    """Return stock last reported within `days` of `run_date` and by then unsold for at least `days`."""
    business_date = col("business_date")
    latest_columns = ("business_date", "item_name", "closing_balance", "closing_cost")
    idle_days = datediff(business_date, coalesce("last_sale_date", "first_date"))
    return (
        positions.filter(business_date <= run_date)
        .groupBy(*STORE_SKU)
        .agg(
            *[max_by(name, business_date).alias(name) for name in latest_columns],
            F.max(when(col("sales_qty") > 0, business_date)).alias("last_sale_date"),
            F.min(business_date).alias("first_date"),
        )
        .filter(
            (business_date >= run_date - timedelta(days)) & (col("closing_balance") > 0)
        )
        .withColumn("idle_days", idle_days)
        .filter(col("idle_days") >= days)
        .drop("first_date")
    )


def aggregate_quarterly_movements(
    fact: DataFrame, dates: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate star schema sales, purchases and shrinkage by quarter, outlet type and product.

    The fact table is pre-aggregated by quarter before joining the store and product dimensions,
    which grow with the chain.
    """
    quarter_columns = ("year_num", "quarter_name")
    totals = (
        _join_dimension(fact, dates, "date_key", *quarter_columns)
        .groupBy(*quarter_columns, "store_key", "product_key")
        .agg(
            count("*").alias("rows"),
            *[F.sum(name).alias(name) for name in QUARTERLY_MEASURES],
        )
    )
    totals = _join_dimension(totals, stores, "store_key", "outlet_type")
    totals = _join_dimension(totals, products, "product_key", "item_name")
    return totals.groupBy(*quarter_columns, "outlet_type", "item_name").agg(
        F.sum("rows").alias("fact_rows"),
        count_distinct("store_key").alias("store_count"),
        *[rounded_sum(name).alias(name) for name in QUARTERLY_MEASURES],
    )


def _join_dimension(
    facts: DataFrame, dimension: DataFrame, join_key: str, *attributes: str
) -> DataFrame:
    """Join facts to a dimension deduplicated on `join_key`, taking the minimum of each attribute."""
    typed_key = col(join_key).cast(facts.schema[join_key].dataType).alias(join_key)
    deduplicated = dimension.groupBy(typed_key).agg(
        *[F.min(name).alias(name) for name in attributes]
    )
    return null_safe_join(facts.dropna(subset=join_key), deduplicated, [join_key])
