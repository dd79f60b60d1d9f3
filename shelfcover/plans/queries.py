"""Entry points that run each job on a directory of source tables and return the data it wrote.

`landing_rows` and `raw_positions` provide the initial landing directory and raw history. Jobs run
on copies in scratch space, or under `warehouse_dir` if they accept that argument.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcover import snapshot
from shelfcover.concurrency import run_concurrently
from shelfcover.functions.dates import utc_timestamp
from shelfcover.functions.numbers import coalesce_zero
from shelfcover.models.bronze import parse_measures
from shelfcover.models.views import Views
from shelfcover.models.warehouse import Warehouse
from shelfcover.operators.merge import union_all
from shelfcover.policy import DEFAULT_POLICY, Policy
from shelfcover.schema import POSITION_COLUMNS
from shelfcover.sources.builds import BlueGreenTable
from shelfcover.sources.catalog import Sources
from shelfcover.sources.storage import (
    create_literal_df,
    materialize,
    create_scratch_folder,
)

# Payload fields used to spot-check a load: the key, a measure and a column newly added upstream.
DISPLAY_COLUMNS = ("business_date", "store_name", "sku", "closing_balance", "lot_code")


def _filter_ingested_before(raw_df: DataFrame, cutoff: datetime) -> DataFrame:
    return raw_df.filter(col("ingested_at") < utc_timestamp(cutoff))
