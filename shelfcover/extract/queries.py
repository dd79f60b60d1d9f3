"""Extract steps exposed as queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from shelfcover.schema import REQUEST_KEY
from shelfcover.sources.catalog import Sources
